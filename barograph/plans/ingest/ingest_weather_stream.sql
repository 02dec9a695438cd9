WITH closed AS (
    SELECT location, count(DISTINCT window_start) AS windows, count(*) AS windowed_readings
    FROM streamed_windows
    WHERE window_end <= (SELECT max(timestamp) FROM streamed) - INTERVAL 10 MINUTE
    GROUP BY location
), kept AS (
    SELECT location, count(*) AS archived, count(alert_type) AS alerts
    FROM streamed
    GROUP BY location
)
SELECT kept.location, archived, coalesce(windows, 0) AS windows,
       coalesce(windowed_readings, 0) AS windowed_readings, alerts
FROM kept LEFT JOIN closed ON kept.location IS NOT DISTINCT FROM closed.location
