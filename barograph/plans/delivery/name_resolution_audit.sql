WITH watched AS (SELECT location FROM watchlist WHERE location IS NOT NULL)
SELECT requested, resolved, responses, responses / sum(responses) OVER (PARTITION BY requested)
           AS share,
       requested <> resolved AS renamed,
       requested IN (FROM watched) AND resolved NOT IN (FROM watched) AS hidden
FROM (SELECT requested, resolved, count(*) AS responses FROM flattened GROUP BY ALL)
WHERE resolved IS NOT NULL
