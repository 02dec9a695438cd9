SELECT window_start, window_end, location, count(*) AS reading_count, avg(temperature_c) AS avg_temp
FROM streamed_windows JOIN delivery_watermarks ON run = delivery
WHERE (closed_before IS NULL OR window_end > closed_before)
  AND window_end <= (SELECT max(closed_after) FROM delivery_watermarks)
GROUP BY ALL
