SELECT date_trunc('minute', timestamp) - to_minutes(back) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, location,
       avg(temperature_c) AS avg_temp, max(temperature_c) AS max_temp,
       min(temperature_c) AS min_temp, stddev_samp(temperature_c) AS temp_stddev,
       avg(humidity) AS avg_humidity, max(humidity) AS max_humidity, min(humidity) AS min_humidity,
       avg(pressure_mb) AS avg_pressure, max(pressure_mb) AS max_pressure,
       min(pressure_mb) AS min_pressure, avg(wind_kph) AS avg_wind,
       count(*) AS reading_count, TIMESTAMP '2024-01-31' AS computed_at
FROM archive, range(5) AS steps(back)
GROUP BY window_start, location
