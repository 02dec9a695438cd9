WITH RECURSIVE alerts AS (
    SELECT location, alert_type, timestamp,
           row_number() OVER (PARTITION BY location, alert_type ORDER BY timestamp) AS place
    FROM streamed
    WHERE location IS NOT NULL AND alert_type IS NOT NULL
), successors AS MATERIALIZED (
    SELECT a.location, a.alert_type, a.place, min(b.place) AS next_place
    FROM alerts a JOIN alerts b USING (location, alert_type)
    WHERE b.timestamp >= a.timestamp + INTERVAL 30 MINUTE
    GROUP BY ALL
), notified AS (
    SELECT location, alert_type, place, 0::BIGINT AS muted_before FROM alerts WHERE place = 1
    UNION ALL
    SELECT location, alert_type, next_place, next_place - place - 1
    FROM notified JOIN successors USING (location, alert_type, place)
)
SELECT location, alert_type, timestamp, muted_before
FROM notified JOIN alerts USING (location, alert_type, place)
