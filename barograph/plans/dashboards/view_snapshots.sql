SELECT view_id, location, reading_id, timestamp, metric,
       CASE metric WHEN 'temperature_c' THEN temperature_c WHEN 'humidity' THEN humidity
                   WHEN 'pressure_mb' THEN pressure_mb WHEN 'wind_kph' THEN wind_kph END AS value,
       if(heat_index > 40, 1, 0) + if(pressure_mb < 995, 1, 0) + if(wind_kph > 40, 1, 0)
           AS advisories
FROM view_cities JOIN archive_judged USING (location)
WHERE timestamp <= opened_at
QUALIFY row_number()
        OVER (PARTITION BY view_id, location ORDER BY timestamp DESC, reading_id DESC) = 1
