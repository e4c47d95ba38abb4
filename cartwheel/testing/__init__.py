"""Helpers for checking jobs against reference SQL run in DuckDB."""
