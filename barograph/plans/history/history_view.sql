SELECT * EXCLUDE (usable)
FROM typed_docs
WHERE usable AND timestamp >= '2024-01-01' AND location IN (SELECT location FROM watchlist)
ORDER BY timestamp
