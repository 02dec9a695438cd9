"""Temporal and spatial analysis of readings."""
