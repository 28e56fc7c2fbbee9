"""Readers for input tables and vendor files, and table storage with atomic writes."""
