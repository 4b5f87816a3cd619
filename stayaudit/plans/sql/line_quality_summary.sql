SELECT line_class, CAST(SUM(n) AS BIGINT) AS lines, CAST(COUNT(*) AS BIGINT) AS distinct_lines FROM (
  SELECT value, COUNT(*) AS n,
    CASE WHEN regexp_matches(value, '^\s*$') THEN 'blank'
         WHEN NOT json_valid(t) THEN 'invalid'
         WHEN json_type(t) <> 'OBJECT' THEN 'invalid'
         WHEN coalesce(json_type(t, '$.year') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
              AND coalesce(json_type(t, '$.month') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
              AND coalesce(json_type(t, '$.day') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
              AND coalesce(json_type(t, '$.Precision') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
              AND coalesce(json_type(t, '$.avg_tmpr_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
              AND coalesce(json_type(t, '$.lng') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
              AND coalesce(json_type(t, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
         THEN 'record' ELSE 'invalid' END AS line_class
  FROM (SELECT value, regexp_replace(regexp_replace(value, '^' || chr(65279), ''), '^\s+|\s+$', '', 'g') AS t
        FROM weather_lines)
  GROUP BY value, t
) GROUP BY line_class
