SELECT hotel_id, CAST(COUNT(*) AS BIGINT) AS bookings,
       CAST(COUNT(*) FILTER (WHERE NOT (date_diff_col BETWEEN 2 AND 30)) AS BIGINT) AS valid,
       CAST(COUNT(*) FILTER (WHERE date_diff_col BETWEEN 2 AND 30) AS BIGINT) AS invalid,
       CAST(COUNT(*) FILTER (WHERE date_diff_col IS NULL) AS BIGINT) AS ungapped,
       MIN(date_diff_col) AS min_gap, MAX(date_diff_col) AS max_gap, CAST(AVG(date_diff_col) AS DOUBLE) AS mean_gap
FROM gaps GROUP BY hotel_id
