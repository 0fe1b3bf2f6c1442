"""Joins of whole texts with tables of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_SENT = 2_000_000


def sent_if_small(ids: DataFrame, most: int = MOST_SENT) -> DataFrame:
    """A stored table of ids, sent to every task if it has at most ``most`` rows (some 32 MB).

    The texts it is joined with then stay where they are; beyond that size Spark shuffles both.
    """
    return F.broadcast(ids) if ids.limit(most + 1).count() <= most else ids
