SELECT location, timestamp::DATE AS event_date, alert_type, severity, count(*) AS alerts,
       count(*) / any_value(that_day) AS share,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM (SELECT *, count(*) OVER (PARTITION BY location, timestamp::DATE) AS that_day
      FROM archive_judged)
WHERE alert_type IS NOT NULL
GROUP BY ALL
