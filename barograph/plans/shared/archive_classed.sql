-- The archived readings with the weather class of their condition.
SELECT *,
       CASE WHEN regexp_matches(lower(condition), 'sun|clear') THEN 'clear'
            WHEN contains(lower(condition), 'cloud') THEN 'cloud'
            WHEN contains(lower(condition), 'rain') THEN 'rain'
            WHEN regexp_matches(lower(condition), 'storm|thunder') THEN 'storm'
            WHEN contains(lower(condition), 'wind') THEN 'wind'
            ELSE 'other' END AS condition_class
FROM archive
