SELECT timestamp, location, temperature_c, humidity, pressure_mb, wind_kph, condition
FROM flattened
WHERE verdict = 'ok'
