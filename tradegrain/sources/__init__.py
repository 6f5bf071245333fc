"""Readers and writers for input tables, file formats, API responses and tables that support upserts."""
