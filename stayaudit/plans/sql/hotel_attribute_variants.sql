SELECT Id, CAST(COUNT(*) AS BIGINT) AS variants, CAST(SUM(n) AS BIGINT) AS records
FROM (SELECT Id, Name, Country, City, Address, Latitude, Longitude, GeoHash, COUNT(*) AS n
      FROM hotels WHERE Id IS NOT NULL GROUP BY ALL)
GROUP BY Id HAVING COUNT(*) > 1
