SELECT CASE GROUPING(h.Country, h.City) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS rollup_level,
       h.Country, h.City, CAST(COUNT(*) AS BIGINT) AS row_count
FROM gaps g JOIN hotels h ON g.hotel_id = h._key
WHERE NOT (g.date_diff_col BETWEEN 2 AND 30)
GROUP BY ROLLUP (h.Country, h.City)
