WITH marked AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY location, alert_type ORDER BY timestamp)
                          + INTERVAL 2 HOUR AS resumes
    FROM archive_judged
    WHERE location IS NOT NULL AND alert_type IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY location, alert_type ORDER BY timestamp)
                  AS episode
    FROM marked
)
SELECT location, alert_type, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(*) AS alerts, count(*) FILTER (severity = 'CRITICAL') AS critical_alerts,
       CASE alert_type WHEN 'HIGH_TEMP' THEN max(temperature_c)
                       WHEN 'LOW_TEMP' THEN min(temperature_c)
                       WHEN 'HIGH_HUMIDITY' THEN max(humidity)
                       WHEN 'LOW_PRESSURE' THEN min(pressure_mb)
                       ELSE max(pressure_mb) END AS peak
FROM numbered
GROUP BY location, alert_type, episode
