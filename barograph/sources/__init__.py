"""Data sources and sinks: message topics, stores, input tables and working directories."""
