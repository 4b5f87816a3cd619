SELECT Country, wd AS weather_date, CAST(COUNT(*) AS BIGINT) AS records, AVG(avg_tmpr_c) AS mean_tmpr_c
FROM (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS wd
  FROM hotels WHERE avg_tmpr_c IS NOT NULL AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
) WHERE wd IS NOT NULL AND "timestamp" <= CAST(wd + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 2 DAY
GROUP BY Country, wd
