"""Replies from a log of tries, and requests for one URL that share a fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wirelake.sinks.store import materialize


def landed_replies(requests: DataFrame, tries: DataFrame, most: int = 10) -> DataFrame:
    """One reply per request: the first try that succeeded, or else the last of at most ``most``.

    A try succeeds with status 200 and a page that isn't blank; any other answer is tried again. A
    request without a recorded answer gets a row with no ``attempts`` and nulls.
    """
    worked = (F.col("status") == 200) & F.coalesce(F.col("body").rlike(r"\S"), F.lit(False))
    good = F.coalesce(worked, F.lit(False))
    first_good_else_last = F.struct(~good, F.when(good, F.col("try_no")).otherwise(-F.col("try_no")))
    answer = F.struct("answered_at", "status", "try_no", "body", "error", good.alias("succeeded"))
    made = tries.where(F.col("try_no") <= most).groupBy("request_id").agg(F.min_by(answer, first_good_else_last).alias("a"))
    return requests.join(made, "request_id", "left").select(
        "request_id", "service", "url",
        F.col("a.answered_at").alias("fetched_at"),
        "a.status",
        F.coalesce(F.col("a.try_no"), F.lit(0)).cast("int").alias("attempts"),
        "a.body", "a.error",
        F.coalesce(F.col("a.succeeded"), F.lit(False)).alias("succeeded"),
    )


def serving_fetches(requests: DataFrame, replies: DataFrame, minutes: int = 60) -> DataFrame:
    """Which fetch serves each request, if a successful one serves its URL for ``minutes`` after it was requested.

    Returns ``request_id``, ``url`` and ``fetch_id``, the request's own id if it has to be fetched. Failed
    fetches serve nobody else, and being served doesn't prolong a fetch.

    Each fetch that serves others follows from the one before: it is the first good request after that
    one has run out. Every good request therefore points to the next, and the pointers are followed in
    doubling steps from the requests that come after a quiet spell. All steps work on one URL and one
    spell of ``minutes`` at a time, so a URL that is requested all day is spread over many tasks.
    """
    lasts = minutes * 60_000_000
    at = F.unix_micros("requested_at")
    asked = requests.select("request_id", "url", at.alias("at"), F.floor(at / lasts).alias("spell"))
    asked = materialize(asked.join(replies.select("request_id", "succeeded"), "request_id"), "asked")
    good = asked.where("succeeded").select("url", "spell", "at", "request_id", F.struct("at", "request_id").alias("found"))
    spells = good.groupBy("url", "spell").agg(F.min("found").alias("first"), F.max("at").alias("last"))

    before = spells.select("url", (F.col("spell") + 1).alias("spell"), F.col("last").alias("last_before"))
    quiet = F.col("last_before").isNull() | (F.col("first.at") - F.col("last_before") > lasts)
    serving = materialize(spells.join(before, ["url", "spell"], "left").where(quiet).select("first.request_id"), "serving")

    run_out = good.select(
        "url", (F.col("spell") + 1).alias("spell"), (F.col("at") + lasts).alias("at"), "request_id",
        F.lit(None).cast(good.schema["found"].dataType).alias("found"),
    )
    later = Window.partitionBy("url", "spell").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    pointed = good.unionByName(run_out).withColumn("next", F.min("found").over(later)).where("found is null")
    after = spells.select("url", (F.col("spell") - 1).alias("spell"), F.col("first").alias("after"))
    pointed = pointed.join(after, ["url", "spell"], "left")
    steps = pointed.select("request_id", F.coalesce("next", "after")["request_id"].alias("next")).where("next is not null")
    steps = materialize(steps, "steps")
    while not steps.isEmpty():
        reached = steps.join(serving, "request_id").select(F.col("next").alias("request_id"))
        serving = materialize(serving.union(reached).distinct(), "serving")
        steps = materialize(steps.join(steps.toDF("next", "far"), "next").select("request_id", F.col("far").alias("next")), "steps")

    fetches = good.join(serving, "request_id").select("url", "spell", "found")  # one a spell at most
    own, last = (fetches.select("url", (F.col("spell") + i).alias("spell"), F.col("found").alias(n)) for i, n in ((0, "own"), (1, "last")))
    served_by = F.when(F.col("own") <= F.struct("at", "request_id"), F.col("own.request_id")).when(
        F.col("at") - F.col("last.at") <= lasts, F.col("last.request_id")
    )
    found = asked.join(own, ["url", "spell"], "left").join(last, ["url", "spell"], "left")
    return found.select("request_id", "url", F.coalesce(served_by, "request_id").alias("fetch_id"))
