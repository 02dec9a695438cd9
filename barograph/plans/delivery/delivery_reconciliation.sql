WITH fetches AS (
    SELECT location, timestamp, count(*) FILTER (stage = 1) AS answers,
           count(*) FILTER (stage = 2) AS sends, count(*) FILTER (stage = 3) AS copies
    FROM (SELECT resolved AS location, timestamp, 1 AS stage FROM flattened
          UNION ALL SELECT location, timestamp, 2 FROM streamed
          UNION ALL SELECT location, timestamp, 3 FROM archive)
    WHERE location IS NOT NULL
    GROUP BY ALL
)
SELECT location, timestamp::DATE AS event_date, answers > 0 AS fetched, sends > 0 AS published,
       copies > 0 AS archived, count(*) AS fetches,
       sum(greatest(sends - 1, 0))::BIGINT AS extra_messages,
       sum(greatest(copies - 1, 0))::BIGINT AS extra_readings
FROM fetches
GROUP BY ALL
