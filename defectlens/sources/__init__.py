"""Scans and sinks: landed tables, API responses, CSV files and the output store."""
