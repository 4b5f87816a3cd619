SELECT band_c, CAST(COUNT(*) AS BIGINT) AS gapped,
       CAST(COUNT(*) FILTER (WHERE date_diff_col BETWEEN 2 AND 30) AS BIGINT) AS invalid,
       CAST(COUNT(*) FILTER (WHERE date_diff_col BETWEEN 2 AND 30) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS invalid_share
FROM (
  SELECT g.date_diff_col, CAST(floor(w.t / 5) * 5 AS INTEGER) AS band_c
  FROM gaps g JOIN (
    SELECT _key, wd, AVG(avg_tmpr_c) AS t FROM (
      SELECT _key, avg_tmpr_c, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS wd
      FROM hotels WHERE _key IS NOT NULL AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
    ) WHERE wd IS NOT NULL GROUP BY _key, wd
  ) w ON g.hotel_id = w._key AND g._ci = w.wd
  WHERE g.date_diff_col IS NOT NULL AND w.t IS NOT NULL
) GROUP BY band_c
