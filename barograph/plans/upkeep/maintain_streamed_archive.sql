SELECT min(message_id) AS reading_id,
       timestamp, location, temperature_c, humidity, pressure_mb, wind_kph, condition
FROM streamed
WHERE timestamp >= '2024-01-29'
GROUP BY ALL
