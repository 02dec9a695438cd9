SELECT m.sensor_id,
       CASE WHEN timestamp IS NULL OR value IS NULL OR isnan(value) OR m.metric_type IS NULL
                 OR m.sensor_id IS NULL THEN 'missing_field'
            WHEN s.sensor_id IS NULL THEN 'unknown_sensor'
            WHEN m.metric_type IS DISTINCT FROM s.metric_type THEN 'wrong_metric'
            WHEN m.unit IS DISTINCT FROM s.unit THEN 'wrong_unit'
            ELSE 'ok' END AS verdict,
       count(*) AS records, max(timestamp AT TIME ZONE 'UTC') AS last_time
FROM measurements m LEFT JOIN sensors s ON m.sensor_id = s.sensor_id
GROUP BY ALL
