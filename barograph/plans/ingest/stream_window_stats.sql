SELECT window_start, window_end, location,
       avg(temperature_c) AS avg_temp, max(temperature_c) AS max_temp,
       min(temperature_c) AS min_temp, stddev_samp(temperature_c) AS temp_stddev,
       avg(humidity) AS avg_humidity, max(humidity) AS max_humidity, min(humidity) AS min_humidity,
       avg(pressure_mb) AS avg_pressure, max(pressure_mb) AS max_pressure,
       min(pressure_mb) AS min_pressure, avg(wind_kph) AS avg_wind,
       count(*) AS reading_count
FROM streamed_windows
WHERE window_end <= (SELECT max(timestamp) FROM streamed_windows) - INTERVAL 10 MINUTE
GROUP BY ALL
