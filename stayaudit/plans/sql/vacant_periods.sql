SELECT hotel_id, CAST(prev_night + 1 AS DATE) AS vacant_from, CAST(night - 1 AS DATE) AS vacant_to,
       CAST(night - prev_night - 1 AS INTEGER) AS nights
FROM (
  SELECT hotel_id, night, LAG(night) OVER (PARTITION BY hotel_id ORDER BY night) AS prev_night
  FROM (
    SELECT DISTINCT hotel_id, CAST(unnest(generate_series(_ci, _co - 1, INTERVAL 1 DAY)) AS DATE) AS night
    FROM scan WHERE hotel_id IS NOT NULL AND _ci IS NOT NULL AND _co IS NOT NULL AND _co > _ci
  )
) WHERE night - prev_night > 1
