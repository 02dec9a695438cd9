SELECT location, * EXCLUDE (location)
FROM archive
WHERE location IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location ORDER BY timestamp DESC, reading_id DESC) = 1
ORDER BY location
