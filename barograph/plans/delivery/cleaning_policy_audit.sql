WITH judged AS (
    SELECT payloads.received_at::DATE AS received_date, sent_at IS NOT NULL AS in_archive,
           coalesce(list_has_all(json_keys(doc), ['timestamp', 'location']), false) AS in_live,
           list_count([temperature_c, humidity, pressure_mb, wind_kph]) = 4 AS in_history,
           nullif(TRY_CAST(doc ->> 'pressure_mb' AS DOUBLE), 'NaN') AS shown_pressure
    FROM payloads LEFT JOIN streamed USING (message_id)
)
SELECT * EXCLUDE (shown_pressure), count(*) AS messages,
       count(*) FILTER (in_live AND shown_pressure IS NULL) AS false_storms
FROM judged
GROUP BY ALL
