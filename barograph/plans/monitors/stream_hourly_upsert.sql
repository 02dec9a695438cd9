SELECT location, date_trunc('hour', timestamp) AS hour_start, count(*) AS reading_count,
       avg(temperature_c) AS avg_temp, min(temperature_c) AS min_temp,
       max(temperature_c) AS max_temp, count(alert_type) AS alerts
FROM streamed
GROUP BY ALL
