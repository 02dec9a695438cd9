SELECT condition, condition_class,
       CASE condition_class WHEN 'clear' THEN '☀️' WHEN 'cloud' THEN '☁️' WHEN 'rain' THEN '🌧️'
                            WHEN 'storm' THEN '⛈️' WHEN 'wind' THEN '💨' ELSE '🌍' END AS icon,
       count(*) AS reading_count, count(DISTINCT location) AS locations
FROM archive_classed
GROUP BY ALL
