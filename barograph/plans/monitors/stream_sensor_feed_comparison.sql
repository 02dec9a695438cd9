WITH feed AS (
    SELECT location, date_trunc('hour', timestamp) AS hour_start, count(*) AS feed_count,
           avg(temperature_c) AS feed_temp, max(timestamp) AS newest
    FROM streamed
    WHERE location IS NOT NULL AND temperature_c IS NOT NULL
    GROUP BY ALL
), sensed AS (
    SELECT location, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS hour_start,
           count(*) AS sensor_count, avg(value) AS sensor_temp,
           max(timestamp AT TIME ZONE 'UTC') AS newest
    FROM measurements
    WHERE metric_type = 'temperature' AND unit = 'celsius' AND timestamp IS NOT NULL
      AND location IS NOT NULL AND NOT isnan(value)
    GROUP BY ALL
)
SELECT location, hour_start, feed_count, sensor_count, feed_temp, sensor_temp,
       sensor_temp - feed_temp AS difference
FROM feed JOIN sensed USING (location, hour_start)
WHERE hour_start + INTERVAL 70 MINUTE
      <= least((SELECT max(newest) FROM feed), (SELECT max(newest) FROM sensed))
