SELECT message_id,
       row_number() OVER (ORDER BY timestamp DESC, message_id DESC)::INTEGER AS feed_rank,
       timestamp, location, temperature_c, humidity, pressure_mb, wind_kph, condition
FROM lenient
QUALIFY feed_rank <= 200 AND location IN (SELECT location FROM watchlist)
ORDER BY feed_rank
