WITH moments AS (
    SELECT TIMESTAMP '2024-01-31' - to_hours(back) AS as_of FROM range(720) AS steps(back)
), ballots AS (
    SELECT condition, timestamp AS valid_from,
           lead(timestamp, 1, TIMESTAMP 'infinity')
               OVER (PARTITION BY location ORDER BY timestamp, reading_id) AS valid_until
    FROM archive
    WHERE condition IS NOT NULL AND location IN (SELECT location FROM watchlist)
), tally AS (
    SELECT as_of, condition, count(*) AS n
    FROM moments JOIN ballots ON valid_from <= as_of AND as_of < valid_until
    GROUP BY ALL
)
SELECT as_of, coalesce(first(condition ORDER BY n DESC, condition), '') AS condition,
       coalesce(max(n), 0) AS votes, coalesce(sum(n), 0)::BIGINT AS voters
FROM moments LEFT JOIN tally USING (as_of)
GROUP BY as_of
