SELECT "topic", "partition", "offset", Id, wd AS weather_date, ad AS arrival_date, CAST(ad - wd AS INTEGER) AS days_late
FROM (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS wd,
         CAST(timezone('UTC', "timestamp") AS DATE) AS ad
  FROM hotels WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
) WHERE wd IS NOT NULL AND ad - wd > 1
