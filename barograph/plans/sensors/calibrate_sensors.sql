WITH sensed AS (
    SELECT sensor_id, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS hour_start,
           avg(value) AS x
    FROM measurements
    WHERE metric_type = 'temperature' AND unit = 'celsius' AND isfinite(value)
    GROUP BY ALL
), provided AS (
    SELECT location, date_trunc('hour', timestamp) AS hour_start, avg(temperature_c) AS y
    FROM archive
    WHERE isfinite(temperature_c)
    GROUP BY ALL
), fitted AS (
    SELECT sensor_id, location, x, y, regr_slope(y, x) OVER sensor AS gain,
           regr_intercept(y, x) OVER sensor AS bias
    FROM sensed JOIN sensors USING (sensor_id) JOIN provided USING (location, hour_start)
    WINDOW sensor AS (PARTITION BY sensor_id)
)
SELECT sensor_id, location, count(*) AS paired_hours, any_value(gain) AS gain,
       any_value(bias) AS bias, sqrt(avg(pow(y - x, 2))) AS rmse_before,
       sqrt(avg(pow(y - gain * x - bias, 2))) AS rmse_after
FROM fitted
GROUP BY sensor_id, location
HAVING count(*) >= 12 AND max(x) - min(x) > 0.01
