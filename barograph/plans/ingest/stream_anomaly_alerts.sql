SELECT timestamp, location, temperature_c, humidity, pressure_mb, wind_kph, condition, alert_type,
       if(temperature_c > 45 OR temperature_c < -10 OR humidity > 98 OR pressure_mb < 970,
          'CRITICAL', 'WARNING') AS severity,
       CASE alert_type
            WHEN 'HIGH_TEMP' THEN 'High temperature detected: ' || temperature_c || ' °C'
            WHEN 'LOW_TEMP' THEN 'Low temperature detected: ' || temperature_c || ' °C'
            WHEN 'HIGH_HUMIDITY' THEN 'High humidity detected: ' || humidity || ' %'
            WHEN 'LOW_PRESSURE' THEN 'Low pressure detected: ' || pressure_mb || ' hPa'
            ELSE 'High pressure detected: ' || pressure_mb || ' hPa' END AS alert_message
FROM streamed
WHERE alert_type IS NOT NULL
