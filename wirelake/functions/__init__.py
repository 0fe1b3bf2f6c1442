"""Column-level helpers: text counts, time parsing, URL and HTML extraction."""
