SELECT metric, reading_id, location, time_bucket(INTERVAL 6 HOUR, timestamp) AS bucket_start,
       timestamp, value
FROM archive_values
WINDOW bucket AS (PARTITION BY location, metric, time_bucket(INTERVAL 6 HOUR, timestamp))
QUALIFY 1 IN (row_number() OVER (bucket ORDER BY timestamp, reading_id),
              row_number() OVER (bucket ORDER BY timestamp DESC, reading_id DESC),
              row_number() OVER (bucket ORDER BY value, timestamp, reading_id),
              row_number() OVER (bucket ORDER BY value DESC, timestamp, reading_id))
