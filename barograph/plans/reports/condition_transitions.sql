WITH hourly AS (
    SELECT location, date_trunc('hour', timestamp) AS hour_start,
           last(condition_class ORDER BY timestamp, reading_id) AS kind
    FROM archive_classed
    WHERE location IS NOT NULL AND condition IS NOT NULL
    GROUP BY ALL
)
SELECT a.location, a.kind AS from_class, b.kind AS to_class, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.location, a.kind) AS probability
FROM hourly a JOIN hourly b
  ON a.location = b.location AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
GROUP BY a.location, a.kind, b.kind
