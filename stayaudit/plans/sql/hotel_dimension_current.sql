SELECT Id, a.Name, a.Country, a.City, a.Address, a.Latitude, a.Longitude, a.GeoHash,
       first_seen, last_seen, records
FROM (
  SELECT Id, arg_max({'Name': Name, 'Country': Country, 'City': City, 'Address': Address, 'Latitude': Latitude,
                      'Longitude': Longitude, 'GeoHash': GeoHash}, ("timestamp", "partition", "offset")) AS a,
         MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen, CAST(COUNT(*) AS BIGINT) AS records
  FROM hotels WHERE Id IS NOT NULL GROUP BY Id
)
