SELECT reading_id, location, timestamp, temperature_c, count(*) OVER past AS baseline_count,
       avg(temperature_c) OVER past AS baseline_mean,
       CASE WHEN baseline_count >= 10
             AND min(temperature_c) OVER past < max(temperature_c) OVER past
            THEN (temperature_c - baseline_mean) / stddev_samp(temperature_c) OVER past
       END AS z_score
FROM archive
WHERE location IS NOT NULL AND temperature_c IS NOT NULL
WINDOW past AS (PARTITION BY location ORDER BY epoch_us(timestamp)
                RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
