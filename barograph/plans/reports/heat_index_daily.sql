SELECT location, timestamp::DATE AS event_date, count(*) AS reading_count,
       avg(heat_index)::DOUBLE AS avg_heat_index, max(heat_index)::DOUBLE AS max_heat_index,
       first(timestamp ORDER BY heat_index DESC, timestamp) AS peak_at,
       count(*) FILTER (heat_index > 40) AS extreme_count
FROM archive_judged
WHERE location IS NOT NULL AND heat_index IS NOT NULL
GROUP BY ALL
