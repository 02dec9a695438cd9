WITH arrivals AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, received_at) + INTERVAL 10 SECOND AS due
    FROM lenient
    WHERE received_at >= '2024-01-29' AND location IN (SELECT location FROM watchlist)
)
SELECT refresh_at, timestamp, location, temperature_c, humidity, pressure_mb, wind_kph, condition,
       concat_ws(',',
           if(temperature_c::DECIMAL(24, 8) + 0.02 * humidity::DECIMAL(24, 8) > 40, 'heat', NULL),
           if(pressure_mb < 995, 'storm', NULL),
           if(wind_kph > 40, 'wind', NULL)) AS advisories
FROM (SELECT DISTINCT location, due AS refresh_at FROM arrivals) JOIN arrivals USING (location)
WHERE due <= refresh_at
QUALIFY row_number()
        OVER (PARTITION BY refresh_at, location ORDER BY timestamp DESC, message_id DESC) = 1
