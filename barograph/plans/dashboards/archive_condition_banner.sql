WITH ballots AS (
    SELECT condition
    FROM archive
    WHERE condition IS NOT NULL AND location IN (SELECT location FROM watchlist)
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY timestamp DESC, reading_id DESC) = 1
), winner AS (
    SELECT coalesce(first(condition ORDER BY n DESC, condition), '') AS condition,
           coalesce(max(n), 0) AS votes, coalesce(sum(n), 0)::BIGINT AS voters
    FROM (SELECT condition, count(*) AS n FROM ballots GROUP BY condition)
)
SELECT *, CASE WHEN regexp_matches(lower(condition), 'sun|clear') THEN '☀️'
               WHEN contains(lower(condition), 'cloud') THEN '☁️'
               WHEN contains(lower(condition), 'rain') THEN '🌧️'
               WHEN regexp_matches(lower(condition), 'storm|thunder') THEN '⛈️'
               WHEN contains(lower(condition), 'wind') THEN '💨'
               ELSE '🌍' END AS icon
FROM winner
