SELECT Id, year, month, day, Latitude, Longitude, lat, lng FROM (
  SELECT *,
    CASE WHEN regexp_matches(regexp_replace(Latitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(regexp_replace(Latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS tlat,
    CASE WHEN regexp_matches(regexp_replace(Longitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(regexp_replace(Longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS tlng
  FROM hotels
) WHERE NOT ((Latitude IS NULL AND lat IS NULL) OR coalesce(tlat = lat, false))
     OR NOT ((Longitude IS NULL AND lng IS NULL) OR coalesce(tlng = lng, false))
