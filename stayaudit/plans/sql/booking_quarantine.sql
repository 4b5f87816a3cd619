SELECT * FROM (
  SELECT id, hotel_id, srch_ci, srch_co, source_file,
    CASE WHEN hotel_id IS NULL THEN 'null_hotel_id'
         WHEN srch_ci IS NULL THEN 'null_checkin'
         WHEN _ci IS NULL THEN 'unreadable_checkin'
         WHEN NOT regexp_matches(srch_ci, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN 'nonstandard_checkin'
         WHEN _co IS NULL THEN 'bad_checkout'
         WHEN _co < _ci THEN 'checkout_before_checkin' END AS reason
  FROM scan
) WHERE reason IS NOT NULL
