-- Booking rows of the .avro files, with check-in and check-out read as dates.
SELECT *,
  CASE WHEN regexp_matches(regexp_replace(srch_ci, '^\s+|\s+$', '', 'g'), '^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?$')
       THEN TRY_CAST(split_part(regexp_replace(srch_ci, '^\s+|\s+$', '', 'g'), '-', 1) || '-' ||
                     coalesce(nullif(split_part(regexp_replace(srch_ci, '^\s+|\s+$', '', 'g'), '-', 2), ''), '1') || '-' ||
                     coalesce(nullif(split_part(regexp_replace(srch_ci, '^\s+|\s+$', '', 'g'), '-', 3), ''), '1') AS DATE)
  END AS _ci,
  CASE WHEN regexp_matches(regexp_replace(srch_co, '^\s+|\s+$', '', 'g'), '^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?$')
       THEN TRY_CAST(split_part(regexp_replace(srch_co, '^\s+|\s+$', '', 'g'), '-', 1) || '-' ||
                     coalesce(nullif(split_part(regexp_replace(srch_co, '^\s+|\s+$', '', 'g'), '-', 2), ''), '1') || '-' ||
                     coalesce(nullif(split_part(regexp_replace(srch_co, '^\s+|\s+$', '', 'g'), '-', 3), ''), '1') AS DATE)
  END AS _co
FROM bookings
WHERE suffix(source_file, '.avro')
