"""Reading landed reply tables.

A landed table holds one row per HTTP reply with its request columns, ``fetched_at``,
``status``, ``attempts``, ``body`` (or ``html``) and ``error``. Retries can land the same
reply twice; such rows are exact copies, so a reply is identified by its request id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` stored as Parquet under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_replies(replies: DataFrame) -> DataFrame:
    """Keep one row per reply.

    The landed tables promise that rows sharing a request id are exact copies, so a distinct
    over the columns a job needs keeps one row per reply. It plans as a hash aggregate that
    collapses copies on the map side (no sort of reply bodies). Select the needed columns and
    apply row filters first: that shrinks the shuffle to what the job reads.
    """
    return replies.distinct()


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least the cluster's default parallelism before heavy parsing.

    Used before the Python HTML parsing, the one step heavy enough to be worth an extra
    stage on small inputs. A small landed table can arrive as one Parquet row group, i.e.
    one task; it is then redistributed round-robin. Inputs already split into enough
    partitions are left as they are, so large inputs pay no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
