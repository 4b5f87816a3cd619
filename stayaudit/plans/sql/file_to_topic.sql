SELECT 'hotel-weather' AS "topic", encode('0') AS key, encode(value) AS value FROM weather_lines
