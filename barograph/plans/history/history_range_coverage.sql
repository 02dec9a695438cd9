SELECT time_range, location, count(*) AS matched, count(*) FILTER (usable) AS usable,
       min(timestamp) FILTER (usable) AS first_time, max(timestamp) FILTER (usable) AS last_time
FROM typed_docs
JOIN (VALUES ('1h', 60), ('24h', 1440), ('7d', 10080), ('30d', 43200)) AS ranges(time_range, length)
  ON timestamp >= TIMESTAMP '2024-01-31' - to_minutes(length)
GROUP BY time_range, location
