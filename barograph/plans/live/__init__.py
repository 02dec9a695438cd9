"""Live dashboard jobs."""
