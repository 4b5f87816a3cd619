SELECT hotel_id, expedia_id, srch_ci, srch_co, date_diff_col
FROM gaps g
WHERE NOT (date_diff_col BETWEEN 2 AND 30)
  AND (hotel_id IS NULL OR NOT EXISTS (SELECT 1 FROM hotels h WHERE h._key = g.hotel_id))
