"""Ranking operators: top-n reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def latest_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` (planned as a single top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)
