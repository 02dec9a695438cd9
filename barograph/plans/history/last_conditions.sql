SELECT location,
       last(condition ORDER BY timestamp, reading_id) FILTER (condition IS NOT NULL) AS condition,
       max(timestamp) FILTER (condition IS NOT NULL) AS condition_at, max(timestamp) AS latest_at
FROM archive
WHERE location IS NOT NULL
GROUP BY location
