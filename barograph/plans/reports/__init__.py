"""Weather reporting jobs."""
