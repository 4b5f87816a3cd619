SELECT _key AS hotel_id, CAST(COUNT(*) AS BIGINT) AS records
FROM hotels h WHERE _key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM scan s WHERE s.hotel_id = h._key)
GROUP BY _key
