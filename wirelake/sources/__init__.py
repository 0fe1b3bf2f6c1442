"""Readers that turn landed reply tables into parsed records."""
