SELECT h.City, CAST(COUNT(*) AS BIGINT) AS row_count
FROM gaps g JOIN hotels h ON g.hotel_id = h._key
WHERE NOT (g.date_diff_col BETWEEN 2 AND 30)
GROUP BY h.City
