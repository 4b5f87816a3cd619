SELECT decode(value) AS value, CAST(COUNT(*) AS BIGINT) AS copies,
       MIN("timestamp") AS first_timestamp, MAX("timestamp") AS last_timestamp
FROM hotel_weather_topic WHERE value IS NOT NULL
GROUP BY value HAVING COUNT(*) >= 2
