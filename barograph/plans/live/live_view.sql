SELECT location, timestamp, temperature_c, humidity, pressure_mb, wind_kph, condition
FROM lenient
WHERE location IN (SELECT location FROM watchlist)
QUALIFY row_number() OVER (PARTITION BY location ORDER BY timestamp DESC, message_id DESC) = 1
ORDER BY location
