WITH ballots AS (
    SELECT view_id, arg_max(condition, (timestamp, reading_id)) AS condition
    FROM view_cities JOIN archive USING (location)
    WHERE timestamp <= opened_at AND condition IS NOT NULL
    GROUP BY view_id, location
), tally AS (
    SELECT view_id, condition, count(*) AS n FROM ballots GROUP BY ALL
)
SELECT view_id, coalesce(first(condition ORDER BY n DESC, condition), '') AS condition,
       coalesce(max(n), 0) AS votes, coalesce(sum(n), 0)::BIGINT AS voters
FROM dashboard_views LEFT JOIN tally USING (view_id)
GROUP BY view_id
