-- The archived readings in UTC, with NaN as null.
SELECT reading_id, timestamp AT TIME ZONE 'UTC' AS timestamp, location,
       if(isnan(temperature_c), NULL, temperature_c) AS temperature_c,
       if(isnan(humidity), NULL, humidity) AS humidity,
       if(isnan(pressure_mb), NULL, pressure_mb) AS pressure_mb,
       if(isnan(wind_kph), NULL, wind_kph) AS wind_kph,
       condition
FROM readings
