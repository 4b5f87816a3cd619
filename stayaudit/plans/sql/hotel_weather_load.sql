SELECT Id, Name, Country, City, Address, Latitude, Longitude, GeoHash,
       year, month, day, avg_tmpr_c, lng, lat, Precision
FROM hotels
