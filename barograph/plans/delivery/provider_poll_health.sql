WITH polls AS (
    SELECT DISTINCT response_id, requested, status_code, fetched_at AT TIME ZONE 'UTC' AS moment
    FROM weather_responses
), numbered AS (
    SELECT *, count(*) FILTER (status_code = 200)
              OVER (PARTITION BY requested, moment::DATE ORDER BY moment, response_id) AS successes
    FROM polls
), measured AS (
    SELECT *, count(*) FILTER (status_code IS DISTINCT FROM 200)
              OVER (PARTITION BY requested, moment::DATE, successes) AS failure_run
    FROM numbered
)
SELECT requested, moment::DATE AS fetch_date, count(*) AS polls,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (status_code IS NULL) AS unanswered,
       max(failure_run) AS longest_failure_run,
       max(moment) FILTER (status_code = 200) AS last_success_at
FROM measured
GROUP BY ALL
