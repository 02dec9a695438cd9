WITH peaks AS (
    SELECT timestamp::DATE AS event_date, category, location, value, timestamp AS reached_at, sign
    FROM archive_values
    JOIN (VALUES ('hottest', 'temperature_c', -1), ('coldest', 'temperature_c', 1),
                 ('windiest', 'wind_kph', -1), ('lowest_pressure', 'pressure_mb', 1))
         AS categories(category, metric, sign) USING (metric)
    QUALIFY row_number()
            OVER (PARTITION BY event_date, category, location ORDER BY sign * value, timestamp) = 1
)
SELECT event_date, category,
       row_number() OVER (PARTITION BY event_date, category
                          ORDER BY sign * value, location)::INTEGER AS place,
       location, value, reached_at
FROM peaks
QUALIFY place <= 10
