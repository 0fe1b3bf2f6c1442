"""The fetcher: bounded retries, attempt counts, landing columns, per-host spreading."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from wirelake.sources.fetch import fetch


def flaky_transport(row):
    # Made-up replies: ids divisible by 3 fail twice with 503 before succeeding,
    # ids divisible by 5 never answer, others answer at once.
    n = row["request_id"]
    row["_calls"] = row.get("_calls", 0) + 1
    if n % 5 == 0:
        return None, None, "read timeout"
    if n % 3 == 0 and row["_calls"] < 3:
        return 503, None, "HTTP 503"
    return 200, f'{{"id": {n}}}', None


def test_retries_and_attempts(spark):
    reqs = spark.createDataFrame(
        [(i, f"https://host{i % 2}.test/q?id={i}") for i in range(1, 31)], "request_id bigint, url string"
    )
    clock = datetime(2024, 1, 1, tzinfo=timezone.utc)
    out = {r.request_id: r for r in fetch(reqs, flaky_transport, per_host=3, max_attempts=3, backoff_s=0, clock=lambda: clock).collect()}
    assert len(out) == 30
    for i, r in out.items():
        if i % 5 == 0:
            assert (r.status, r.attempts, r.body, r.error) == (None, 3, None, "read timeout")
        elif i % 3 == 0:
            assert (r.status, r.attempts) == (200, 3)
        else:
            assert (r.status, r.attempts, r.body) == (200, 1, f'{{"id": {i}}}')
        assert r.fetched_at == clock.replace(tzinfo=None) or r.fetched_at.replace(tzinfo=timezone.utc) == clock


def test_hot_host_is_spread_over_tasks(spark):
    reqs = spark.createDataFrame([(i, f"https://one.test/{i}") for i in range(200)], "request_id bigint, url string")

    def ok(row):
        return 200, "x", None

    tagged = fetch(reqs, ok, per_host=4, backoff_s=0).withColumn("part", F.spark_partition_id())
    parts = tagged.groupBy("part").count().collect()
    assert len(parts) > 1 and max(p["count"] for p in parts) < 200
