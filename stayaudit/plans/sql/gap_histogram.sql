SELECT date_diff_col, CAST(COUNT(*) AS BIGINT) AS bookings,
       CASE WHEN date_diff_col IS NULL THEN NULL WHEN date_diff_col BETWEEN 2 AND 30 THEN 'invalid' ELSE 'valid' END AS validity
FROM gaps GROUP BY date_diff_col
