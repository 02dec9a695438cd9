SELECT event_date, ['city', 'province', NULL, 'all'][grouping(province, location) + 1] AS level,
       province, location, count(*) AS reading_count, count(DISTINCT location) AS locations,
       avg(temperature_c) AS avg_temp, max(wind_kph) AS max_wind, count(alert_type) AS alerts
FROM (SELECT *, timestamp::DATE AS event_date FROM archive_judged LEFT JOIN cities USING (location))
GROUP BY event_date, ROLLUP (province, location)
