"""Lookups against small dimension tables (code dictionaries)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after checking it holds at most ``max_rows`` rows.

    Larger dimensions are joined by shuffle (and adaptive execution may still broadcast
    them once measured).
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def decode(df: DataFrame, codes: DataFrame, domain: str, code_col: str, label_col: str) -> DataFrame:
    """Add ``label_col``: the label of ``code_col`` in the ``domain`` dictionary (null when unknown).

    Codes match exactly. Repeated dictionary rows are copies and count once, so every input
    row is kept exactly once.
    """
    dim = (
        codes.where(F.col("domain") == domain)
        .select(F.col("code").alias(f"_code_{label_col}"), F.col("label").alias(label_col))
        .dropDuplicates([f"_code_{label_col}"])
    )
    dim = broadcast_if_small(dim)
    return df.join(dim, df[code_col] == dim[f"_code_{label_col}"], "left").drop(f"_code_{label_col}")
