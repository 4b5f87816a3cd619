SELECT source_file, CAST(COUNT(*) AS BIGINT) AS total_rows, suffix(source_file, '.avro') AS is_read,
       CAST(COUNT(DISTINCT id) AS BIGINT) AS distinct_ids,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bookings b2 WHERE b2.source_file = b.source_file)) AS BIGINT) AS repeated_rows,
       MIN(date_time) AS min_date_time, MAX(date_time) AS max_date_time
FROM bookings b GROUP BY source_file
