SELECT c.Country, CAST(SUM(n.n) AS BIGINT) AS bookings, CAST(COUNT(*) AS BIGINT) AS hotels
FROM (SELECT hotel_id, COUNT(*) AS n FROM gaps WHERE NOT (date_diff_col BETWEEN 2 AND 30) AND hotel_id IS NOT NULL GROUP BY hotel_id) n
JOIN (SELECT DISTINCT _key, Country FROM hotels WHERE _key IS NOT NULL) c ON n.hotel_id = c._key
GROUP BY c.Country
