SELECT hotel_id, CAST(COUNT(*) AS BIGINT) AS bookings,
       CAST(COUNT(_co - _ci) AS BIGINT) AS readable,
       CAST(COUNT(*) FILTER (WHERE _co - _ci = 0) AS BIGINT) AS zero,
       CAST(COUNT(*) FILTER (WHERE _co - _ci < 0) AS BIGINT) AS negative,
       CAST(AVG(_co - _ci) AS DOUBLE) AS mean_nights,
       CAST(MAX(_co - _ci) AS INTEGER) AS max_nights
FROM scan WHERE hotel_id IS NOT NULL GROUP BY hotel_id
