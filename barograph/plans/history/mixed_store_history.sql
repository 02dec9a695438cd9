SELECT * FROM (
    SELECT 'older' AS origin, object_id, if(native_time IS NULL, 'text', 'date') AS stored_as,
           typed_docs.* EXCLUDE (object_id, usable)
    FROM typed_docs JOIN history_docs USING (object_id)
    UNION ALL
    SELECT 'stream', message_id::VARCHAR, 'date',
           timestamp, location, temperature_c, humidity, pressure_mb, wind_kph, condition, NULL
    FROM streamed
)
WHERE timestamp >= '2024-01-24' AND location IN (SELECT location FROM watchlist)
  AND list_count([temperature_c, humidity, pressure_mb, wind_kph]) = 4
ORDER BY timestamp
