"""Models trained on the archive.

Per-city models are fitted from aggregates, so no single task has to hold all of a city's readings.
Models shared by all cities are trained with Spark ML.
"""
