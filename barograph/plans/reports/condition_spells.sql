WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY timestamp, reading_id) AS place,
           row_number() OVER (PARTITION BY location, condition_class ORDER BY timestamp, reading_id)
               AS place_in_class
    FROM archive_classed
    WHERE location IS NOT NULL AND condition IS NOT NULL
)
SELECT arg_min(reading_id, place) AS first_reading_id, location, condition_class,
       min(timestamp) AS started_at,
       lead(min(timestamp)) OVER (PARTITION BY location ORDER BY min(place)) AS ended_at,
       count(*) AS reading_count
FROM numbered
GROUP BY location, condition_class, place - place_in_class
