WITH latest AS (
    SELECT *
    FROM archive_judged
    WHERE location IN (SELECT location FROM watchlist)
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY timestamp DESC, reading_id DESC) = 1
)
SELECT location, 'heat' AS advisory, timestamp, heat_index::DOUBLE AS value,
       '🔥 Extreme Heat Index: ' || round(heat_index, 1) || '°C' AS message
FROM latest WHERE heat_index > 40
UNION ALL
SELECT location, 'storm', timestamp, pressure_mb,
       '⛈️ Storm Warning: Low Pressure ' || pressure_mb || ' mb'
FROM latest WHERE pressure_mb < 995
UNION ALL
SELECT location, 'wind', timestamp, wind_kph, '💨 Strong Winds: ' || wind_kph || ' kph'
FROM latest WHERE wind_kph > 40
