SELECT Country, City, wd AS weather_date, CAST(COUNT(DISTINCT Id) AS BIGINT) AS hotels,
       AVG(avg_tmpr_c) AS mean_tmpr_c, MIN(avg_tmpr_c) AS min_tmpr_c, MAX(avg_tmpr_c) AS max_tmpr_c
FROM (
  SELECT DISTINCT Id, Name, Country, City, Address, Latitude, Longitude, GeoHash, year, month, day, avg_tmpr_c, lng, lat, Precision,
         TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS wd
  FROM hotels WHERE avg_tmpr_c IS NOT NULL AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
) WHERE wd IS NOT NULL
GROUP BY Country, City, wd
