WITH dated AS (
    SELECT *, (timestamp + to_minutes(coalesce(utc_offset_min, 0)))::DATE AS local_date,
           count(condition) OVER (PARTITION BY location, local_date, condition) AS mentions
    FROM archive LEFT JOIN cities USING (location)
    WHERE location IS NOT NULL
)
SELECT location, local_date, count(*) AS reading_count, min(temperature_c) AS min_temp,
       max(temperature_c) AS max_temp, avg(temperature_c) AS avg_temp,
       avg(humidity) AS avg_humidity, min(pressure_mb) AS min_pressure, max(wind_kph) AS max_wind,
       first(condition ORDER BY mentions DESC, condition) AS main_condition
FROM dated
GROUP BY ALL
