"""Stored tables: versioned keyed tables, append tables, key-value and JSON exports."""
