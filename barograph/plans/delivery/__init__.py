"""Audits of the delivery pipeline from the provider to the archive."""
