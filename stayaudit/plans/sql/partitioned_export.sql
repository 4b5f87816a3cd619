SELECT hotel_id, expedia_id, srch_co, date_diff_col,
       CAST(month(_ci) AS INTEGER) AS srch_ci_month,
       CAST(day(_ci) AS INTEGER) AS srch_ci_day,
       CAST(year(_ci) AS INTEGER) AS srch_ci_year
FROM gaps WHERE NOT (date_diff_col BETWEEN 2 AND 30)
