SELECT s.id, s.hotel_id, s.srch_ci, w.checkin_tmpr_c, CAST(coalesce(w.weather_records, 0) AS BIGINT) AS weather_records
FROM scan s LEFT JOIN (
  SELECT _key, wd, COUNT(*) AS weather_records, AVG(avg_tmpr_c) AS checkin_tmpr_c FROM (
    SELECT _key, avg_tmpr_c, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS wd
    FROM hotels WHERE _key IS NOT NULL AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
  ) WHERE wd IS NOT NULL GROUP BY _key, wd
) w ON s.hotel_id = w._key AND s._ci = w.wd
