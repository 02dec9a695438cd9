-- Each city with every city within 100 km by the haversine formula, itself included.
WITH placed AS (SELECT * FROM cities WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
SELECT a.location, b.location AS nearby
FROM placed a JOIN placed b
  ON 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
     + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) <= 100
