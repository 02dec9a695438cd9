-- The topic's readings under the live view's policy.
WITH fields AS (
    SELECT *, [coalesce(nullif(TRY_CAST(field AS DOUBLE), 'NaN'), 0)
               FOR field IN doc ->> ['temperature_c', 'humidity', 'pressure_mb', 'wind_kph']]
                  AS metrics
    FROM payloads
    WHERE list_has_all(json_keys(doc), ['timestamp', 'location'])
)
SELECT message_id, received_at, coalesce(sent_at, received_at) AS timestamp,
       doc ->> 'location' AS location, metrics[1] AS temperature_c, metrics[2] AS humidity,
       metrics[3] AS pressure_mb, metrics[4] AS wind_kph,
       if(list_contains(json_keys(doc), 'condition'), doc ->> 'condition', '') AS condition,
       sent_at IS NULL AS time_filled
FROM fields
