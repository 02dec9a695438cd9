"""Reports on alerts and advisories."""
