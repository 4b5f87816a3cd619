SELECT hotel_id, expedia_id, srch_ci, srch_co, date_diff_col, Name, Country, City, Address, Latitude, Longitude, GeoHash, early AS known_at_checkin
FROM gaps JOIN (
  SELECT a.hotel_id, a._ci, h.*, h."timestamp" < CAST(a._ci + 1 AS TIMESTAMP) AS early
  FROM (SELECT DISTINCT hotel_id, _ci FROM gaps) a JOIN hotels h ON h._key = a.hotel_id
  QUALIFY ROW_NUMBER() OVER (PARTITION BY a.hotel_id, a._ci ORDER BY early DESC,
    CASE WHEN early THEN -1 ELSE 1 END * epoch_us("timestamp"), CASE WHEN early THEN -1 ELSE 1 END * "partition", CASE WHEN early THEN -1 ELSE 1 END * "offset") = 1
) USING (hotel_id, _ci)
WHERE date_diff_col NOT BETWEEN 2 AND 30
