SELECT hotel_id, expedia_id, srch_co, date_diff_col, month(_ci)::INTEGER, day(_ci)::INTEGER, year(_ci)::INTEGER,
       CASE WHEN SUM(one) > 0 THEN 'added' ELSE 'withdrawn' END, abs(SUM(one))::BIGINT
FROM (
  SELECT hotel_id, expedia_id, srch_co, _ci, date_diff_col, 1 AS one FROM gaps
  UNION ALL
  SELECT hotel_id, id, srch_co, _ci, _ci - LAG(_ci) OVER (PARTITION BY hotel_id ORDER BY srch_ci NULLS FIRST, srch_co NULLS FIRST, id), -1
  FROM scan WHERE source_file <> (SELECT MAX(source_file) FROM scan)
)
WHERE date_diff_col NOT BETWEEN 2 AND 30
GROUP BY hotel_id, expedia_id, srch_co, date_diff_col, _ci
HAVING SUM(one) <> 0
