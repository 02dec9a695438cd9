SELECT * EXCLUDE (received_at) FROM lenient
