"""Append-only time-series tables with a per-series high-water-mark cache.

Incremental loads need the latest stored date of every series. Scanning the whole table for
it on every load (or every stream micro-batch) grows with the table, so each load is written
as its own partition ``load=N`` and a small versioned cache keeps ``(series..., _mark)`` with
the last load it covers. A load reads the cache plus only the loads newer than it, so the
marks stay exact even when a run died between appending rows and refreshing the cache.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.sinks.store import VersionedTable, hadoop_fs

LOAD_COLUMN = "load"


class MarkedSeriesTable:
    def __init__(self, spark: SparkSession, path: str, series: Sequence[str], date: str = "date"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.series = list(series)
        self.date = date
        self.cache = VersionedTable(spark, f"{self.path}_marks")

    def _loads(self) -> list[int]:
        fs, hpath = hadoop_fs(self.spark, self.path)
        if not fs.exists(hpath):
            return []
        out = []
        for status in fs.listStatus(hpath):
            m = re.match(rf"^{LOAD_COLUMN}=(\d+)$", status.getPath().getName())
            if m and status.isDirectory():
                out.append(int(m.group(1)))
        return sorted(out)

    def read(self) -> DataFrame | None:
        """The stored rows (without the load column), or None before the first load."""
        if not self._loads():
            return None
        return self.spark.read.parquet(self.path).drop(LOAD_COLUMN)

    def marks(self) -> DataFrame | None:
        """Latest stored date per series as ``(series..., date)``, or None when empty."""
        cached = self.cache.read()
        covered = -1
        parts = []
        if cached is not None:
            covered = cached.agg(F.max("covered")).first()[0]
            covered = -1 if covered is None else covered
            parts.append(cached.select(*self.series, "_mark"))
        newer = [n for n in self._loads() if n > covered]
        if newer:
            recent = self.spark.read.parquet(self.path).where(F.col(LOAD_COLUMN).isin(newer))
            parts.append(recent.groupBy(*self.series).agg(F.max(self.date).alias("_mark")))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.groupBy(*self.series).agg(F.max("_mark").alias(self.date))

    def append(self, rows: DataFrame, marks_before: DataFrame | None) -> None:
        """Append ``rows`` as a new load, then refresh the mark cache to cover it."""
        loads = self._loads()
        load = (loads[-1] if loads else 0) + 1
        rows.withColumn(LOAD_COLUMN, F.lit(load)).write.mode("append").partitionBy(LOAD_COLUMN).parquet(self.path)
        if load not in self._loads():
            return  # nothing was admitted: the marks are unchanged
        written = self.spark.read.parquet(f"{self.path}/{LOAD_COLUMN}={load}")
        new_marks = written.groupBy(*self.series).agg(F.max(self.date).alias("_mark"))
        if marks_before is not None:
            new_marks = new_marks.unionByName(marks_before.withColumnRenamed(self.date, "_mark"))
        self.cache.write(
            new_marks.groupBy(*self.series).agg(F.max("_mark").alias("_mark")).withColumn("covered", F.lit(load))
        )
