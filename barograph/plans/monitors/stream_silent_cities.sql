WITH marked AS (
    SELECT location, timestamp,
           timestamp > lag(timestamp) OVER (PARTITION BY location ORDER BY timestamp)
                       + INTERVAL 2 HOUR AS resumes
    FROM streamed
    WHERE location IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY location ORDER BY timestamp) AS stretch
    FROM marked
)
SELECT location, min(timestamp) AS active_from, max(timestamp) AS last_seen,
       last_seen + INTERVAL 2 HOUR AS alarm_at, count(*) AS reading_count
FROM numbered
GROUP BY location, stretch
HAVING alarm_at < (SELECT max(timestamp) FROM marked) - INTERVAL 10 MINUTE
