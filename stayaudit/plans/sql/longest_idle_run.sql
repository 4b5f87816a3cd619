SELECT hotel_id, longest_run, run_days, run_start, run_end FROM (
  SELECT hotel_id, CAST(COUNT(*) AS BIGINT) AS longest_run, CAST(SUM(date_diff_col) AS BIGINT) AS run_days,
         arg_min(srch_ci, _pos) AS run_start, arg_max(srch_ci, _pos) AS run_end,
         ROW_NUMBER() OVER (PARTITION BY hotel_id ORDER BY COUNT(*) DESC, MIN(_pos)) AS rk
  FROM (
    SELECT *, SUM(CASE WHEN inv THEN 0 ELSE 1 END) OVER (PARTITION BY hotel_id ORDER BY _pos) AS run_group
    FROM (SELECT *, coalesce(date_diff_col BETWEEN 2 AND 30, false) AS inv FROM gaps WHERE hotel_id IS NOT NULL)
  ) WHERE inv
  GROUP BY hotel_id, run_group
) WHERE rk = 1
