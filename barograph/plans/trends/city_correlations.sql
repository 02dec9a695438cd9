WITH placed AS (SELECT * FROM hourly_means JOIN cities USING (location))
SELECT a.location AS location_a, b.location AS location_b, province, count(*) AS shared_hours,
       CASE WHEN max(a.avg_temp) - min(a.avg_temp) >= 1e-9
             AND max(b.avg_temp) - min(b.avg_temp) >= 1e-9
            THEN corr(a.avg_temp, b.avg_temp) END AS correlation,
       avg(a.avg_temp - b.avg_temp) AS mean_difference
FROM placed a JOIN placed b USING (province, hour_start)
WHERE a.location < b.location
GROUP BY a.location, b.location, province
HAVING count(*) >= 24
