SELECT reading_id, timestamp, location, temperature_c AS value
FROM archive
WHERE location IN (SELECT location FROM watchlist)
ORDER BY timestamp
