WITH published AS (
    SELECT * FROM flattened WHERE verdict = 'ok'
), closed AS (
    SELECT location, count(DISTINCT window_end) AS windows
    FROM (
        SELECT location, date_trunc('minute', timestamp) + to_minutes(ahead) AS window_end
        FROM published, range(1, 6) AS steps(ahead)
    )
    WHERE window_end <= (SELECT max(timestamp) FROM published) - INTERVAL 10 MINUTE
    GROUP BY location
)
SELECT location, max(timestamp) AS latest_at, count(*) AS archived,
       count(*) FILTER (timestamp >= '2024-01-30'
           AND list_count([temperature_c, humidity, pressure_mb, wind_kph]) = 4) AS history_rows,
       count(*) FILTER (temperature_c > 40 OR temperature_c < -5 OR humidity > 95
           OR pressure_mb < 980 OR pressure_mb > 1040) AS alerts,
       coalesce(any_value(windows), 0) AS windows
FROM published LEFT JOIN closed USING (location)
WHERE location IN (SELECT location FROM watchlist)
GROUP BY location
