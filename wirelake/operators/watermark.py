"""Per-series high-water marks for incremental loads of time series.

A row of reply ``r`` for series ``s`` and date ``d`` is admitted when ``d`` is later than every
date of ``s`` in all replies before ``r`` (and in the stored table). The mark of a series is
therefore the running maximum of its dates in reply order. It is computed on one row per
(reply, series) -- a reply holds about a hundred days, so this table is a hundred times
smaller than the rows it admits -- in two levels (per landing day, then within the day), so a
series holding a large share of all replies is still spread over many window partitions.
The marks are then joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def marks(stored: DataFrame, series: Sequence[str], date: str = "date") -> DataFrame:
    """Latest stored date per series."""
    return stored.groupBy(*series).agg(F.max(date).alias("_mark"))


def rows_after_marks(batch: DataFrame, mark_table: DataFrame, series: Sequence[str], date: str = "date") -> DataFrame:
    """Batch rows later than their own series' mark (any date for a series without a mark).

    Series compare null-safely. The mark table holds one row per series; adaptive execution
    broadcasts it once it has been measured small, and splits skewed partitions otherwise.
    """
    m = mark_table.select(*[F.col(c).alias(f"_m_{c}") for c in series], "_mark")
    cond = None
    for c in series:
        part = batch[c].eqNullSafe(m[f"_m_{c}"])
        cond = part if cond is None else cond & part
    joined = batch.join(m, cond, "left")
    keep = F.col("_mark").isNull() | (F.col(date) > F.col("_mark"))
    return joined.where(keep).drop("_mark", *[f"_m_{c}" for c in series])


def prior_maxima(per_reply: DataFrame, series: Sequence[str], order: Sequence[str], bucket) -> DataFrame:
    """Add ``_prior``: the maximum ``_reply_max`` of the same series over all earlier rows.

    Computed in two levels so no window partition holds more than one series-bucket:
    a running maximum over per-bucket maxima (one row per series and bucket), and a running
    maximum within each (series, bucket). ``bucket`` must not decrease along ``order``
    (the landing day of ``fetched_at`` order, for example).
    """
    with_bucket = per_reply.withColumn("_bucket", bucket)
    buckets = with_bucket.groupBy(*series, "_bucket").agg(F.max("_reply_max").alias("_bucket_max"))
    earlier_buckets = Window.partitionBy(*series).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *[F.col(c).alias(f"_b_{c}") for c in series],
        F.col("_bucket").alias("_b_bucket"),
        F.max("_bucket_max").over(earlier_buckets).alias("_before_bucket"),
    )
    earlier_in_bucket = Window.partitionBy(*series, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = with_bucket.withColumn("_in_bucket", F.max("_reply_max").over(earlier_in_bucket))
    cond = inside["_bucket"].eqNullSafe(buckets["_b_bucket"])
    for c in series:
        cond = cond & inside[c].eqNullSafe(buckets[f"_b_{c}"])
    joined = inside.join(buckets, cond, "left")
    return joined.select(
        *per_reply.columns,
        F.greatest(F.col("_in_bucket"), F.col("_before_bucket")).alias("_prior"),
    ).drop("_reply_max")


def admit_in_reply_order(
    rows: DataFrame,
    series: Sequence[str],
    reply_order: Sequence[str],
    reply_key: str = "request_id",
    stored: DataFrame | None = None,
    date: str = "date",
    reply_maxima: DataFrame | None = None,
) -> DataFrame:
    """Rows admitted when replies are applied one by one in ``reply_order``.

    ``stored`` (optional) is the table already loaded; its latest date per series is the
    starting mark. Each (series, date) is admitted at most once, from the first reply that
    brought it. ``reply_maxima`` (optional) gives each reply's latest date per series
    (columns: series, reply key, reply order, ``_reply_max``); callers that can read it
    straight off the parsed replies avoid deriving it from the exploded rows.
    """
    series = list(series)
    if reply_maxima is None:
        reply_maxima = rows.groupBy(*series, reply_key, *reply_order).agg(F.max(date).alias("_reply_max"))
    per_reply = reply_maxima.groupBy(*series, reply_key, *reply_order).agg(F.max("_reply_max").alias("_reply_max"))
    prior = prior_maxima(per_reply, series, [*reply_order, reply_key], F.to_date(F.col(reply_order[0])))
    if stored is not None:
        start = marks(stored, series, date).select(*[F.col(c).alias(f"_s_{c}") for c in series], "_mark")
        cond = None
        for c in series:
            part = prior[c].eqNullSafe(start[f"_s_{c}"])
            cond = part if cond is None else cond & part
        prior = (
            prior.join(start, cond, "left")
            .withColumn("_prior", F.greatest(F.col("_prior"), F.col("_mark")))
            .drop("_mark", *[f"_s_{c}" for c in series])
        )
    p = prior.select(*[F.col(c).alias(f"_p_{c}") for c in series], F.col(reply_key).alias("_p_key"), "_prior")
    cond = rows[reply_key] == p["_p_key"]
    for c in series:
        cond = cond & rows[c].eqNullSafe(p[f"_p_{c}"])
    joined = rows.join(p, cond, "inner")
    keep = F.col("_prior").isNull() | (F.col(date) > F.col("_prior"))
    return joined.where(keep).drop("_prior", "_p_key", *[f"_p_{c}" for c in series])
