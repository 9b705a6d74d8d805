"""Readers of the raw log table and the parser-run records."""
