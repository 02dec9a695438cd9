SELECT object_id, timestamp, location, location AS sensor_id,
       unnest(['temperature', 'humidity', 'pressure', 'wind']) AS metric_type,
       unnest([temperature_c, humidity, pressure_mb, wind_kph]) AS value,
       unnest(['celsius', 'percent', 'hPa', 'kph']) AS unit
FROM typed_docs
WHERE usable AND timestamp >= '2024-01-24' AND location IN (SELECT location FROM watchlist)
