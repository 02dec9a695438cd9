SELECT * EXCLUDE (requested, resolved) FROM flattened
