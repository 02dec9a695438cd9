SELECT sensor_id, metric_type, unit,
       date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS window_start,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value) AS value_stddev, count(*) AS record_count
FROM (SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM measurements)
WHERE timestamp IS NOT NULL
GROUP BY ALL
