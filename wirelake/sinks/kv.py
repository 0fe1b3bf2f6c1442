"""Key-value records: ``(key, value)`` rows where the latest write of a key wins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirelake.sinks.store import KeyedTable


def json_value(*cols: Column | str) -> Column:
    """JSON object text of the given columns, writing nulls as ``null`` rather than omitting them."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def write_kv(batch: DataFrame, path: str, order: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` (``key``, ``value`` and ``order`` columns) into the key-value table at ``path``.

    Writes apply in ``order``; the last write of a key wins, also when an older write is
    landed after a newer one or a batch is replayed. Returns the stored table.
    """
    return KeyedTable(batch.sparkSession, path, "key", order).upsert(batch.select("key", "value", *order))


def write_kv_with_client(batch: DataFrame, client_factory: Callable[[], object]) -> None:
    """Send ``(key, value)`` rows to an external key-value store, one client per partition.

    ``client_factory`` builds a client with a ``set(key, value)`` method on the executor.
    Rows should be reduced to the last write per key first (see :func:`write_kv`), which
    makes the writes idempotent when a task is retried.
    """

    def send(rows):
        client = client_factory()
        for row in rows:
            client.set(row["key"], row["value"])

    batch.select("key", "value").foreachPartition(send)
