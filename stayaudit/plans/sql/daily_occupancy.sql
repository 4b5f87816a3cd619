SELECT hotel_id, CAST(night AS DATE) AS night, CAST(COUNT(*) AS BIGINT) AS in_house, CAST(SUM(srch_rm_cnt) AS BIGINT) AS rooms
FROM (
  SELECT hotel_id, srch_rm_cnt, unnest(generate_series(_ci, _co - 1, INTERVAL 1 DAY)) AS night
  FROM scan WHERE hotel_id IS NOT NULL AND _ci IS NOT NULL AND _co IS NOT NULL AND _co > _ci
) GROUP BY hotel_id, night
