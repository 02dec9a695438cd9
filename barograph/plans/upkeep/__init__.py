"""Maintenance jobs that rebuild and update the stores."""
