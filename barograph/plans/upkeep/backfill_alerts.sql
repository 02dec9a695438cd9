SELECT * EXCLUDE (heat_index),
       CASE alert_type
            WHEN 'HIGH_TEMP' THEN 'High temperature detected: ' || temperature_c || ' °C'
            WHEN 'LOW_TEMP' THEN 'Low temperature detected: ' || temperature_c || ' °C'
            WHEN 'HIGH_HUMIDITY' THEN 'High humidity detected: ' || humidity || ' %'
            WHEN 'LOW_PRESSURE' THEN 'Low pressure detected: ' || pressure_mb || ' hPa'
            ELSE 'High pressure detected: ' || pressure_mb || ' hPa' END AS alert_message,
       TIMESTAMP '2024-01-31' AS detected_at
FROM archive_judged
WHERE alert_type IS NOT NULL
