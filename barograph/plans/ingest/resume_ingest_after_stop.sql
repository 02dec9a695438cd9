WITH filled AS (
    SELECT DISTINCT location, window_end
    FROM streamed_windows JOIN delivery_watermarks ON run = delivery
    WHERE closed_before IS NULL OR window_end > closed_before
)
SELECT run,
       (SELECT count(*) FROM streamed WHERE delivery <= run) AS archived,
       (SELECT count(*) FROM filled WHERE window_end <= closed_after) AS windows,
       (SELECT count(alert_type) FROM streamed WHERE delivery <= run) AS alerts
FROM delivery_watermarks
