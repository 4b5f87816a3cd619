SELECT r.Id, r.Name, r.Country, r.City, r.Address, r.Latitude, r.Longitude, r.GeoHash, r.year, r.month, r.day,
       r.avg_tmpr_c, r.lng, r.lat, r.Precision, r."partition", r."offset", r."timestamp"
FROM (
  SELECT arg_max(h, ("timestamp", "partition", "offset")) AS r
  FROM (SELECT * FROM hotels) h
  WHERE Id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
  GROUP BY Id, year, month, day
)
