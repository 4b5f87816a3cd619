SELECT "topic", "partition", MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       CAST(COUNT(*) AS BIGINT) AS records,
       CAST(MAX("offset") - MIN("offset") + 1 - COUNT(DISTINCT "offset") AS BIGINT) AS missing_offsets,
       CAST(COUNT(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
       MIN("timestamp") AS min_timestamp, MAX("timestamp") AS max_timestamp
FROM hotel_weather_topic GROUP BY "topic", "partition"
