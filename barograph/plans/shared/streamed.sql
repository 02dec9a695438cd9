-- The topic's readings under the strict policy, with their alert type and delivery.
WITH fields AS (
    SELECT message_id, received_at, sent_at AS timestamp,
           doc ->> 'location' AS location, doc ->> 'condition' AS condition,
           [if(json_type(field) IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
               nullif(TRY_CAST(field AS DOUBLE), 'NaN'), NULL)
            FOR field IN json_extract(
                doc, ['temperature_c', 'humidity', 'pressure_mb', 'wind_kph'])] AS metrics
    FROM payloads
    WHERE sent_at IS NOT NULL
)
SELECT message_id, received_at, timestamp, location, metrics[1] AS temperature_c,
       metrics[2] AS humidity, metrics[3] AS pressure_mb, metrics[4] AS wind_kph, condition,
       CASE WHEN temperature_c > 40 THEN 'HIGH_TEMP'
            WHEN temperature_c < -5 THEN 'LOW_TEMP'
            WHEN humidity > 95 THEN 'HIGH_HUMIDITY'
            WHEN pressure_mb < 980 THEN 'LOW_PRESSURE'
            WHEN pressure_mb > 1040 THEN 'HIGH_PRESSURE' END AS alert_type,
       CASE WHEN received_at < '2024-01-29' THEN 1 WHEN received_at < '2024-01-30' THEN 2
            ELSE 3 END AS delivery
FROM fields
