"""Ingestion of the CSV export into the typed raw tables."""
