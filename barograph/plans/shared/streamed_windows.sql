-- Each streamed reading once for each of its five windows.
SELECT streamed.*, date_trunc('minute', timestamp) - to_minutes(back) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end
FROM streamed, range(5) AS steps(back)
