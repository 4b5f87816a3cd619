SELECT field, CAST(total_rows AS BIGINT) AS total_rows, CAST(nulls AS BIGINT) AS nulls FROM (
  SELECT COUNT(*) AS total_rows,
    COUNT(*) FILTER (WHERE Id IS NULL) AS "Id", COUNT(*) FILTER (WHERE Name IS NULL) AS "Name",
    COUNT(*) FILTER (WHERE Country IS NULL) AS "Country", COUNT(*) FILTER (WHERE City IS NULL) AS "City",
    COUNT(*) FILTER (WHERE Address IS NULL) AS "Address", COUNT(*) FILTER (WHERE Latitude IS NULL) AS "Latitude",
    COUNT(*) FILTER (WHERE Longitude IS NULL) AS "Longitude", COUNT(*) FILTER (WHERE GeoHash IS NULL) AS "GeoHash",
    COUNT(*) FILTER (WHERE year IS NULL) AS "year", COUNT(*) FILTER (WHERE month IS NULL) AS "month",
    COUNT(*) FILTER (WHERE day IS NULL) AS "day", COUNT(*) FILTER (WHERE avg_tmpr_c IS NULL) AS "avg_tmpr_c",
    COUNT(*) FILTER (WHERE lng IS NULL) AS "lng", COUNT(*) FILTER (WHERE lat IS NULL) AS "lat",
    COUNT(*) FILTER (WHERE Precision IS NULL) AS "Precision"
  FROM hotels
) UNPIVOT (nulls FOR field IN ("Id", "Name", "Country", "City", "Address", "Latitude", "Longitude", "GeoHash",
                               "year", "month", "day", "avg_tmpr_c", "lng", "lat", "Precision"))
