SELECT location, time_bucket(INTERVAL 15 MINUTE, timestamp AT TIME ZONE 'UTC') AS timestamp,
       avg(value) FILTER (metric_type = 'temperature') AS temperature_c,
       avg(value) FILTER (metric_type = 'humidity') AS humidity,
       avg(value) FILTER (metric_type = 'pressure') AS pressure_mb,
       avg(value) FILTER (metric_type = 'wind') AS wind_kph,
       count(DISTINCT sensor_id) AS sensor_count
FROM (SELECT DISTINCT * FROM measurements)
WHERE timestamp IS NOT NULL AND location IS NOT NULL AND NOT isnan(value)
  AND unit = CASE metric_type WHEN 'temperature' THEN 'celsius' WHEN 'humidity' THEN 'percent'
                              WHEN 'pressure' THEN 'hPa' WHEN 'wind' THEN 'kph' END
GROUP BY ALL
