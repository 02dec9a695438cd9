"""Idempotent maintenance jobs for stored tables."""
