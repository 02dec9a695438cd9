-- Each provider response once, with its verdict and, if that is 'ok', its reading.
WITH bodies AS (
    SELECT *, TRY_CAST(body AS JSON) AS doc FROM (SELECT DISTINCT * FROM weather_responses)
), picked AS (
    SELECT *, ['$.location.name', '$.current.temp_c', '$.current.humidity',
               '$.current.pressure_mb', '$.current.wind_kph', '$.current.condition.text'] AS paths,
           [json_type(doc, path) FOR path IN paths] AS kinds,
           [json_extract_string(doc, path) FOR path IN paths] AS fields
    FROM bodies
), judged AS (
    SELECT *,
           CASE WHEN status_code IS NULL THEN 'no_answer'
                WHEN status_code <> 200 THEN 'http_error'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
                WHEN list_count(kinds) < 6 THEN 'missing_key'
                ELSE 'ok' END AS verdict,
           [if(kinds[i] = 'VARCHAR', fields[i], NULL) FOR i IN range(1, 7)] AS texts,
           [if(kinds[i] IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
               nullif(TRY_CAST(fields[i] AS DOUBLE), 'NaN'), NULL) FOR i IN range(1, 7)] AS numbers
    FROM picked
)
SELECT response_id, verdict, fetched_at AT TIME ZONE 'UTC' AS timestamp,
       if(verdict = 'ok', texts[1], NULL) AS location,
       if(verdict = 'ok', numbers[2], NULL) AS temperature_c,
       if(verdict = 'ok', numbers[3], NULL) AS humidity,
       if(verdict = 'ok', numbers[4], NULL) AS pressure_mb,
       if(verdict = 'ok', numbers[5], NULL) AS wind_kph,
       if(verdict = 'ok', texts[6], NULL) AS condition,
       requested, if(status_code = 200, texts[1], NULL) AS resolved
FROM judged
