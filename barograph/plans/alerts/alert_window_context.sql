SELECT a.reading_id, a.location, a.timestamp, a.alert_type,
       date_trunc('minute', a.timestamp) AS window_end, count(c.reading_id) AS reading_count,
       avg(c.temperature_c) AS avg_temp, avg(c.humidity) AS avg_humidity,
       avg(c.pressure_mb) AS avg_pressure
FROM archive_judged a LEFT JOIN archive_judged c
  ON a.location = c.location AND c.timestamp < date_trunc('minute', a.timestamp)
 AND c.timestamp >= date_trunc('minute', a.timestamp) - INTERVAL 5 MINUTE
WHERE a.location IS NOT NULL AND a.alert_type IS NOT NULL
GROUP BY ALL
