WITH checks AS (
    SELECT reading_id, location, timestamp, unnest(['heat', 'storm', 'wind']) AS advisory,
           unnest([heat_index::DOUBLE, pressure_mb, wind_kph]) AS value,
           unnest([heat_index > 40, pressure_mb < 995, wind_kph > 40]) AS holds
    FROM archive_judged
), numbered AS (
    -- A period shares its number with the reading that clears it.
    SELECT *, count(*) FILTER (NOT holds) OVER (
                  PARTITION BY location, advisory ORDER BY timestamp DESC, reading_id DESC
              ) AS period
    FROM checks
    WHERE location IS NOT NULL AND holds IS NOT NULL
)
SELECT advisory, first(reading_id ORDER BY timestamp, reading_id) AS first_reading_id, location,
       min(timestamp) AS raised_at, max(timestamp) FILTER (NOT holds) AS cleared_at,
       count(*) FILTER (holds) AS reading_count,
       if(advisory = 'storm', min(value), max(value)) AS extreme
FROM numbered
GROUP BY location, advisory, period
HAVING reading_count > 0
