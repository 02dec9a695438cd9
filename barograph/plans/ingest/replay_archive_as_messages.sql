SELECT * EXCLUDE (reading_id) FROM archive
