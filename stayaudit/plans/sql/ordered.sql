-- Each scan row with the previous row's check-in within its hotel.
SELECT *,
  LAG(srch_ci) OVER w AS _prev_ci,
  LAG(_ci) OVER w AS _prev_date,
  ROW_NUMBER() OVER w AS _pos
FROM scan
WINDOW w AS (PARTITION BY hotel_id ORDER BY srch_ci NULLS FIRST, srch_co NULLS FIRST, id)
