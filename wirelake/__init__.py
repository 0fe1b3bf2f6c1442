"""wirelake: Spark jobs that turn landed news, market, weather and company replies into tables.

Every job reads raw replies (JSON, RSS XML or HTML kept as text, one row per HTTP reply),
parses them with declared schemas, reshapes them into typed tables and loads them with
keyed rules (upsert, unique insert, per-series high-water marks, append).
"""

__version__ = "0.1.0"
