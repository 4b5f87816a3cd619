SELECT Id, version, Name, Country, City, Address, Latitude, Longitude, GeoHash, valid_from,
       LEAD(valid_from) OVER (PARTITION BY Id ORDER BY version) AS valid_to, records
FROM (
  SELECT Id, CAST(version AS INTEGER) AS version,
         arg_min(Name, _rn) AS Name, arg_min(Country, _rn) AS Country, arg_min(City, _rn) AS City,
         arg_min(Address, _rn) AS Address, arg_min(Latitude, _rn) AS Latitude,
         arg_min(Longitude, _rn) AS Longitude, arg_min(GeoHash, _rn) AS GeoHash,
         MIN("timestamp") AS valid_from, CAST(COUNT(*) AS BIGINT) AS records
  FROM (
    SELECT *, SUM(_chg) OVER (PARTITION BY Id ORDER BY _rn) AS version FROM (
      SELECT *, CASE WHEN _rn = 1 THEN 1
                     WHEN Name IS NOT DISTINCT FROM _p.Name AND Country IS NOT DISTINCT FROM _p.Country
                          AND City IS NOT DISTINCT FROM _p.City AND Address IS NOT DISTINCT FROM _p.Address
                          AND Latitude IS NOT DISTINCT FROM _p.Latitude AND Longitude IS NOT DISTINCT FROM _p.Longitude
                          AND GeoHash IS NOT DISTINCT FROM _p.GeoHash THEN 0 ELSE 1 END AS _chg
      FROM (
        SELECT *, ROW_NUMBER() OVER w AS _rn,
               LAG({'Name': Name, 'Country': Country, 'City': City, 'Address': Address, 'Latitude': Latitude,
                    'Longitude': Longitude, 'GeoHash': GeoHash}) OVER w AS _p
        FROM hotels WHERE Id IS NOT NULL
        WINDOW w AS (PARTITION BY Id ORDER BY "timestamp", "partition", "offset")
      )
    )
  ) GROUP BY Id, version
)
