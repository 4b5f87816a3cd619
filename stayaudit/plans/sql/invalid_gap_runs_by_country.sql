SELECT CAST(ROW_NUMBER() OVER (ORDER BY SUM(days) DESC, Country NULLS LAST) AS INTEGER), Country,
       COUNT(DISTINCT hotel_id), COUNT(*), CAST(SUM(days) AS BIGINT)
FROM (
  SELECT hotel_id, run_group, SUM(date_diff_col) AS days
  FROM (
    SELECT *, SUM(CASE WHEN inv THEN 0 ELSE 1 END) OVER (PARTITION BY hotel_id ORDER BY _pos) AS run_group
    FROM (SELECT *, coalesce(date_diff_col BETWEEN 2 AND 30, false) AS inv FROM gaps WHERE hotel_id IS NOT NULL)
  ) WHERE inv
  GROUP BY hotel_id, run_group
) JOIN (SELECT DISTINCT _key AS hotel_id, Country FROM hotels WHERE _key IS NOT NULL) USING (hotel_id)
GROUP BY Country
