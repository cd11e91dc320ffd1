"""Ingest folders of messy CSV exports into raw tables, tracking the outcome of every file and record."""
