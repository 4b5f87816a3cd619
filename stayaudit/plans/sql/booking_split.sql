SELECT hotel_id, expedia_id, srch_ci, srch_co, date_diff_col,
       CASE WHEN date_diff_col BETWEEN 2 AND 30 THEN 'invalid' ELSE 'valid' END AS validity
FROM gaps WHERE date_diff_col IS NOT NULL
