-- Each city's mean temperature per hour.
SELECT location, date_trunc('hour', timestamp) AS hour_start, avg(temperature_c) AS avg_temp
FROM archive
WHERE location IS NOT NULL AND temperature_c IS NOT NULL
GROUP BY ALL
