WITH refreshes (refresh, until) AS (
    VALUES (1, TIMESTAMP '2024-01-29'), (2, TIMESTAMP '2024-01-30'), (3, TIMESTAMP 'infinity')
), feeds AS (
    SELECT refresh, message_id,
           row_number() OVER (PARTITION BY refresh ORDER BY timestamp DESC, message_id DESC)::INTEGER
               AS feed_rank,
           timestamp, location, temperature_c, humidity, pressure_mb, wind_kph
    FROM lenient JOIN refreshes ON received_at < until
    QUALIFY feed_rank <= 200 AND location IN (SELECT location FROM watchlist)
)
SELECT * FROM feeds UNPIVOT (value FOR metric IN (temperature_c, humidity, pressure_mb, wind_kph))
