"""Keyed load rules: last value per key (upsert), first value per key (unique insert).

Both are written as grouped ``max_by``/``min_by`` over a struct of the row, ordered by an
explicit load-order struct. Unlike a window, the aggregate is partially computed before the
shuffle, so a key holding a large share of all rows is collapsed on the map side instead of
landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


NULL_IDENTITY = "_null_identity"


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition where null key parts equal null key parts."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _with_group(rows: DataFrame, keys: Sequence[str], order: Sequence[str], identity: Sequence[str] | None) -> DataFrame:
    """``rows`` plus ``_null_identity``: the identity struct of null-key rows, else null.

    ``keys`` and ``_null_identity`` together name the group a row is collapsed in.
    """
    key_is_null = F.lit(False)
    for k in keys:
        key_is_null = key_is_null | F.col(k).isNull()
    return rows.withColumn(NULL_IDENTITY, F.when(key_is_null, F.struct(*(identity or order))))


def last_per_key(
    rows: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """One row per non-null key holding every column of its last row by ``order``.

    Rows whose key is null never conflict: all are kept, with exact re-deliveries of the
    same row (equal ``identity`` columns, by default ``order``) counted once. Both cases are
    one grouped aggregate -- null-key rows are grouped by their identity instead -- so the
    input is read once.
    """
    keys = _as_list(key)
    cols = rows.columns
    return (
        _with_group(rows, keys, order, identity)
        .groupBy(*keys, NULL_IDENTITY)
        .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
        .select("_row.*")
    )


def first_per_key(rows: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (null equal to null) holding every column of its first row by ``order``."""
    keys = _as_list(key)
    cols = rows.columns
    return (
        rows.groupBy(*keys)
        .agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_row"))
        .select("_row.*")
    )


def unique_insert(
    stored: DataFrame | None,
    batch: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Rows of ``batch`` to append under a unique ``key``: stored rows win, duplicates skip.

    Keys compare null-safely. Of the batch rows whose key is not stored, the first by
    ``order`` is inserted. An empty batch inserts nothing.
    """
    keys = _as_list(key)
    # Collapse the batch to one row per key first: the grouped aggregate combines on the map
    # side, so a hot key reaches the anti join as a single row.
    firsts = first_per_key(batch, keys, order)
    if stored is None:
        return firsts
    stored_keys = stored.select(*keys).distinct()
    return firsts.join(stored_keys, null_safe_condition(firsts, stored_keys, keys), "left_anti")


def unseen(
    stored: DataFrame | None,
    batch: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """First row of each batch key that is not stored (null equal to null)."""
    return unique_insert(stored, batch, key, order)
