SELECT timestamp::DATE AS event_date, location, count(*) AS documents,
       min(timestamp) AS first_time, max(timestamp) AS last_time, avg(temperature_c) AS avg_temp
FROM typed_docs
WHERE usable
GROUP BY ALL
