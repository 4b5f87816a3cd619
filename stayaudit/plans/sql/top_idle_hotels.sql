SELECT CAST(ROW_NUMBER() OVER (ORDER BY invalid_bookings DESC, hotel_id) AS INTEGER) AS hotel_rank,
       hotel_id, invalid_bookings, total_bookings
FROM (
  SELECT hotel_id, CAST(COUNT(*) FILTER (WHERE date_diff_col BETWEEN 2 AND 30) AS BIGINT) AS invalid_bookings,
         CAST(COUNT(*) AS BIGINT) AS total_bookings
  FROM gaps WHERE hotel_id IS NOT NULL GROUP BY hotel_id
) WHERE invalid_bookings > 0
ORDER BY invalid_bookings DESC, hotel_id LIMIT 10
