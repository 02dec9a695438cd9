-- The archived readings with their alert type (null if none), severity and heat index.
SELECT *,
       CASE WHEN temperature_c > 40 THEN 'HIGH_TEMP'
            WHEN temperature_c < -5 THEN 'LOW_TEMP'
            WHEN humidity > 95 THEN 'HIGH_HUMIDITY'
            WHEN pressure_mb < 980 THEN 'LOW_PRESSURE'
            WHEN pressure_mb > 1040 THEN 'HIGH_PRESSURE' END AS alert_type,
       if(temperature_c > 45 OR temperature_c < -10 OR humidity > 98 OR pressure_mb < 970,
          'CRITICAL', 'WARNING') AS severity,
       temperature_c::DECIMAL(24, 8) + 0.02 * humidity::DECIMAL(24, 8) AS heat_index
FROM archive
