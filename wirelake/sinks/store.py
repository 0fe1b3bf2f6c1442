"""Stored tables on plain Parquet in a shared folder.

:class:`KeyedTable` holds one row per key and takes each load as an appended batch.
:class:`VersionedTable` is for small tables that are replaced as a whole. Both write into fresh
numbered folders and read only complete ones (those with Spark's ``_SUCCESS`` marker), so a table is
never overwritten while it is read, and a run that dies while writing leaves nothing that readers see.
Append tables are plain Parquet folders written with ``mode('append')``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wirelake.operators.keyed import last_per_key
from wirelake.session import shared_dir


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def numbered_folders(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """Folders ``<kind>=<number>`` of a stored table as (number, kind, complete), in order of number."""
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        m = re.match(r"^([a-z]+)=(\d+)$", status.getPath().getName())
        if m and status.isDirectory():
            out.append((int(m.group(2)), m.group(1), bool(fs.exists(status.getPath().suffix("/_SUCCESS")))))
    return sorted(out)


class VersionedTable:
    """A small table that is replaced as a whole: complete versions ``v=000001``, ``v=000002``, ..."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame | None:
        """The latest complete version, or None for a table not created yet."""
        done = [n for n, _, complete in numbered_folders(self.spark, self.path) if complete]
        return self.spark.read.parquet(f"{self.path}/v={done[-1]:06d}") if done else None

    def write(self, df: DataFrame) -> None:
        """Write ``df`` as the next version."""
        folders = numbered_folders(self.spark, self.path)
        number = (folders[-1][0] if folders else 0) + 1
        df.write.mode("error").parquet(f"{self.path}/v={number:06d}")


class KeyedTable:
    """A table with one row per key, where the last row by ``order`` wins.

    A load appends its batch, reduced to one row per key, as a new folder ``batch=N``; stored rows
    are not touched, so the cost of a load follows the batch. Reading keeps the last row of each key
    over all batches. :meth:`compact` writes that state as ``whole=N``, and readers then start from
    it; call it between loads when many batches have gathered. Replayed batches and batches that land
    out of order change nothing. A folder that a broken run left incomplete is skipped. One writer at
    a time. Rows whose key is null never replace each other (see
    :func:`wirelake.operators.keyed.last_per_key`).
    """

    def __init__(self, spark: SparkSession, path: str, key: str | Sequence[str], order: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = list(order)

    def _write(self, df: DataFrame, kind: str) -> None:
        folders = numbered_folders(self.spark, self.path)
        number = (folders[-1][0] if folders else 0) + 1
        df.write.mode("error").parquet(f"{self.path}/{kind}={number:06d}")

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Add ``batch``, which holds the key and order columns, and return the stored table."""
        self._write(last_per_key(batch, self.key, self.order), "batch")
        return self.read()

    def read(self) -> DataFrame | None:
        """The last row of each key, or None for a table not created yet."""
        current: list[str] = []
        for number, kind, complete in numbered_folders(self.spark, self.path):
            if complete:
                folder = f"{self.path}/{kind}={number:06d}"
                current = [folder] if kind == "whole" else [*current, folder]
        if not current:
            return None
        rows = self.spark.read.parquet(*current)
        return rows if len(current) == 1 else last_per_key(rows, self.key, self.order)

    def compact(self) -> None:
        """Write the current state as one folder, from which later reads start."""
        rows = self.read()
        if rows is not None:
            self._write(rows, "whole")


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path``, creating it when absent."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_new(df: DataFrame, path: str, key: str) -> None:
    """Append the rows of ``df`` whose ``key`` the Parquet table at ``path`` does not hold yet."""
    if path_exists(df.sparkSession, path):
        df = df.join(df.sparkSession.read.schema(df.schema).parquet(path).select(key), key, "left_anti").select(*df.columns)
    append_parquet(df, path)


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` once to a new Parquet folder in the shared folder and read it back.

    Cuts the lineage (a later action does not recompute the plan, and a lost executor does
    not lose it) and, unlike an RDD checkpoint of an uncached plan, computes ``df`` only once.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/materialized/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
