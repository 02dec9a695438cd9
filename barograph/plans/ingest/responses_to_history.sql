SELECT timestamp, location, temperature_c, humidity, pressure_mb, wind_kph, condition
FROM flattened
WHERE timestamp >= '2024-01-30' AND location IN (SELECT location FROM watchlist)
  AND list_count([temperature_c, humidity, pressure_mb, wind_kph]) = 4
ORDER BY timestamp
