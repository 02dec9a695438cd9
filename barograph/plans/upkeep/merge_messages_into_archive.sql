WITH kept AS (
    SELECT timestamp, location,
           struct_pack(temperature_c, humidity, pressure_mb, wind_kph, condition) AS content
    FROM archive
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY timestamp, location)
), sent AS (
    SELECT timestamp, location,
           struct_pack(temperature_c, humidity, pressure_mb, wind_kph, condition) AS content
    FROM streamed
    QUALIFY message_id = max(message_id) OVER (PARTITION BY timestamp, location)
)
SELECT coalesce(sent.timestamp, kept.timestamp) AS timestamp,
       coalesce(sent.location, kept.location) AS location,
       unnest(coalesce(sent.content, kept.content)),
       CASE WHEN sent.timestamp IS NULL THEN 'untouched'
            WHEN kept.timestamp IS NULL THEN 'inserted'
            WHEN sent.content IS DISTINCT FROM kept.content THEN 'updated'
            ELSE 'unchanged' END AS action
FROM kept FULL JOIN sent
  ON kept.timestamp = sent.timestamp AND kept.location IS NOT DISTINCT FROM sent.location
