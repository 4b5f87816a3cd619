SELECT
  (SELECT CAST(COUNT(*) AS BIGINT) FROM gaps WHERE date_diff_col BETWEEN 2 AND 30) AS invalid_count,
  (SELECT CAST(COUNT(DISTINCT coalesce(h.Country, chr(0)) || CASE WHEN h.Country IS NULL THEN 'n' ELSE 'v' END) AS BIGINT)
     FROM gaps g JOIN hotels h ON g.hotel_id = h._key WHERE NOT (g.date_diff_col BETWEEN 2 AND 30)) AS country_groups,
  (SELECT CAST(COUNT(DISTINCT coalesce(h.City, chr(0)) || CASE WHEN h.City IS NULL THEN 'n' ELSE 'v' END) AS BIGINT)
     FROM gaps g JOIN hotels h ON g.hotel_id = h._key WHERE NOT (g.date_diff_col BETWEEN 2 AND 30)) AS city_groups
