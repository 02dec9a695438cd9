WITH pressures AS (SELECT * FROM archive WHERE location IS NOT NULL AND pressure_mb IS NOT NULL)
SELECT a.reading_id, a.location, a.timestamp, a.pressure_mb, b.reading_id AS earlier_id,
       a.pressure_mb - b.pressure_mb AS change_mb
FROM pressures a LEFT JOIN pressures b
  ON a.location = b.location
 AND b.timestamp BETWEEN a.timestamp - INTERVAL 4 HOUR AND a.timestamp - INTERVAL 3 HOUR
QUALIFY row_number()
        OVER (PARTITION BY a.reading_id ORDER BY b.timestamp DESC, b.reading_id DESC) = 1
