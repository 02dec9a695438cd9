WITH complete AS (
    SELECT * FROM archive_values QUALIFY count(*) OVER (PARTITION BY reading_id) = 4
)
SELECT view_id, location, metric, count(*) AS reading_count, avg(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value
FROM view_cities
JOIN (VALUES ('1h', 1), ('24h', 24), ('7d', 168), ('30d', 720)) AS ranges(hist_range, length)
     USING (hist_range)
JOIN complete USING (location, metric)
WHERE timestamp BETWEEN opened_at - to_hours(length) AND opened_at
GROUP BY ALL
