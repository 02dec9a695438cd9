"""Stateful streaming jobs that run alongside the ingest pipeline."""
