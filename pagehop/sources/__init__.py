"""Readers and writers for title and link files, input tables, stored results and sample data."""
