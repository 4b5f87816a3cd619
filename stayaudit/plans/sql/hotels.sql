-- The topic decoded into the fifteen declared fields, with the hotel key of Id.
SELECT "topic", "partition", "offset", "timestamp", v, _ok, _reason,
  CASE WHEN _ok THEN json_extract_string(v, '$.Id') END AS Id,
  CASE WHEN _ok THEN json_extract_string(v, '$.Name') END AS Name,
  CASE WHEN _ok THEN json_extract_string(v, '$.Country') END AS Country,
  CASE WHEN _ok THEN json_extract_string(v, '$.City') END AS City,
  CASE WHEN _ok THEN json_extract_string(v, '$.Address') END AS Address,
  CASE WHEN _ok THEN json_extract_string(v, '$.Latitude') END AS Latitude,
  CASE WHEN _ok THEN json_extract_string(v, '$.Longitude') END AS Longitude,
  CASE WHEN _ok THEN json_extract_string(v, '$.GeoHash') END AS GeoHash,
  CASE WHEN _ok THEN CAST(json_extract_string(v, '$.year') AS INTEGER) END AS year,
  CASE WHEN _ok THEN CAST(json_extract_string(v, '$.month') AS INTEGER) END AS month,
  CASE WHEN _ok THEN CAST(json_extract_string(v, '$.day') AS INTEGER) END AS day,
  CASE WHEN _ok THEN CAST(json_extract_string(v, '$.avg_tmpr_c') AS DOUBLE) END AS avg_tmpr_c,
  CASE WHEN _ok THEN CAST(json_extract_string(v, '$.lng') AS DOUBLE) END AS lng,
  CASE WHEN _ok THEN CAST(json_extract_string(v, '$.lat') AS DOUBLE) END AS lat,
  CASE WHEN _ok THEN CAST(json_extract_string(v, '$.Precision') AS INTEGER) END AS Precision,
  CASE WHEN _ok AND regexp_matches(regexp_replace(json_extract_string(v, '$.Id'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
       THEN TRY_CAST(regexp_replace(json_extract_string(v, '$.Id'), '^\s+|\s+$', '', 'g') AS BIGINT) END AS _key
FROM (
  SELECT *, CASE
    WHEN v IS NULL THEN 'null_value'
    WHEN NOT json_valid(v) THEN 'not_json'
    WHEN json_type(v) <> 'OBJECT' THEN 'not_json'
    WHEN NOT (
      coalesce(json_type(v, '$.year') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
      AND coalesce(json_type(v, '$.month') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
      AND coalesce(json_type(v, '$.day') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
      AND coalesce(json_type(v, '$.Precision') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
      AND coalesce(json_type(v, '$.avg_tmpr_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
      AND coalesce(json_type(v, '$.lng') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
      AND coalesce(json_type(v, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    ) THEN 'wrong_type'
  END AS _reason, _reason IS NULL AS _ok
  FROM (SELECT *, decode(value) AS v FROM hotel_weather_topic)
)
