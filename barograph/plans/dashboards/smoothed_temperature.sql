WITH RECURSIVE points AS MATERIALIZED (
    SELECT location, timestamp, avg(value) AS value,
           row_number() OVER (PARTITION BY location ORDER BY timestamp) AS place
    FROM archive_values
    WHERE metric = 'temperature_c'
    GROUP BY location, timestamp
), walked AS (
    SELECT *, value AS smoothed FROM points WHERE place = 1
    UNION ALL
    SELECT p.*, p.value + (w.smoothed - p.value)
                          * pow(0.5, (epoch_us(p.timestamp) - epoch_us(w.timestamp)) / 3600e6)
    FROM walked w JOIN points p ON p.location = w.location AND p.place = w.place + 1
)
SELECT * EXCLUDE (place) FROM walked
