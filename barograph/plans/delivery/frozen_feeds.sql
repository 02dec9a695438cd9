WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY timestamp, reading_id)
              - row_number() OVER (
                    PARTITION BY location, temperature_c, humidity, pressure_mb, wind_kph
                    ORDER BY timestamp, reading_id) AS run
    FROM archive
    WHERE location IS NOT NULL AND list_count([temperature_c, humidity, pressure_mb, wind_kph]) = 4
)
SELECT location, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(*) AS reading_count, temperature_c, humidity, pressure_mb, wind_kph
FROM numbered
GROUP BY location, temperature_c, humidity, pressure_mb, wind_kph, run
HAVING reading_count >= 3 AND ended_at >= started_at + INTERVAL 2 HOUR
