SELECT timestamp::DATE AS event_date, sum(n)::BIGINT AS rows_before,
       sum(if(timestamp < '2024-01-01', n, 0))::BIGINT AS expired,
       sum(if(timestamp < '2024-01-01', 0, n - 1))::BIGINT AS copies_removed,
       count(*) FILTER (timestamp >= '2024-01-01') AS rows_after
FROM (SELECT * EXCLUDE (reading_id), count(*) AS n FROM archive GROUP BY ALL)
GROUP BY ALL
