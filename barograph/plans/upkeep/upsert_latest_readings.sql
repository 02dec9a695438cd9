WITH candidates AS (
    SELECT *, 'archive' AS origin FROM archive
    UNION ALL BY NAME
    SELECT *, 'topic' AS origin FROM streamed
)
SELECT timestamp, location, temperature_c, humidity, pressure_mb, wind_kph, condition, origin
FROM candidates
WHERE location IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location ORDER BY timestamp DESC, message_id DESC NULLS LAST, reading_id DESC) = 1
