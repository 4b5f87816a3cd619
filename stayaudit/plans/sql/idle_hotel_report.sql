SELECT DISTINCT h.Id, h.Name, h.Country, h.City, h.Address, h.Longitude, h.Latitude, h.GeoHash, g.date_diff_col
FROM gaps g JOIN hotels h ON g.hotel_id = h._key
WHERE g.date_diff_col BETWEEN 2 AND 30
