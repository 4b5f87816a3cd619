SELECT c.Country, g.month, CAST(SUM(g.gapped) AS BIGINT) AS gapped, CAST(SUM(g.invalid) AS BIGINT) AS invalid,
       CAST(SUM(g.invalid) AS DOUBLE) / CAST(SUM(g.gapped) AS DOUBLE) AS invalid_share
FROM (SELECT hotel_id, CAST(date_trunc('month', _ci) AS DATE) AS month, COUNT(*) AS gapped,
             COUNT(*) FILTER (WHERE date_diff_col BETWEEN 2 AND 30) AS invalid
      FROM gaps WHERE date_diff_col IS NOT NULL AND hotel_id IS NOT NULL GROUP BY ALL) g
JOIN (SELECT DISTINCT _key, Country FROM hotels WHERE _key IS NOT NULL) c ON g.hotel_id = c._key
GROUP BY c.Country, g.month
