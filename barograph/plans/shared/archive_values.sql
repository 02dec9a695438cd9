-- Each known metric of each archived reading that has a location.
SELECT reading_id, timestamp, location, metric, value
FROM archive UNPIVOT (value FOR metric IN (temperature_c, humidity, pressure_mb, wind_kph))
WHERE location IS NOT NULL
