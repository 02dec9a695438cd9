WITH points AS (
    SELECT location, metric, timestamp, avg(value) AS value FROM archive_values GROUP BY ALL
), grid AS (
    SELECT location, metric,
           unnest(generate_series(date_trunc('hour', min(timestamp)), max(timestamp),
                                  INTERVAL 1 HOUR)) AS grid_time
    FROM points
    GROUP BY location, metric
), bracketed AS (
    SELECT g.*, a.value AS value_before, b.value AS value_after,
           epoch_us(grid_time) - epoch_us(a.timestamp) AS since,
           epoch_us(b.timestamp) - epoch_us(a.timestamp) AS apart
    FROM grid g
    ASOF JOIN points a
      ON g.location = a.location AND g.metric = a.metric AND grid_time >= a.timestamp
    ASOF JOIN points b
      ON g.location = b.location AND g.metric = b.metric AND grid_time <= b.timestamp
)
SELECT location, metric, grid_time,
       CASE WHEN apart = 0 THEN value_before
            WHEN apart <= 3 * 3600e6
            THEN value_before + (value_after - value_before) * since / apart
            END AS value,
       CASE WHEN apart = 0 THEN 'observed' WHEN apart <= 3 * 3600e6 THEN 'interpolated'
            ELSE 'gap' END AS method
FROM bracketed
