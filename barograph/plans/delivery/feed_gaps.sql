SELECT location, timestamp AS gap_start,
       lead(timestamp) OVER (PARTITION BY location ORDER BY timestamp) AS gap_end,
       (epoch_us(coalesce(gap_end, TIMESTAMP '2024-01-31')) - epoch_us(gap_start)) / 1e6
           AS gap_seconds
FROM (SELECT DISTINCT location, timestamp FROM archive WHERE location IS NOT NULL)
QUALIFY gap_seconds > 3 * 3600
