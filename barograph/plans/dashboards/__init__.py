"""Dashboard panels and charts computed from the archive."""
