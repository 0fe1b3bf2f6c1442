"""Streams over landed files equal the batch loads, whatever the split, order and restarts."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from tests.helpers import rows_of
from wirelake.plans import air
from wirelake.plans import feeds as fd
from wirelake.plans import headlines as h
from wirelake.plans import market as mk
from wirelake.plans.articles import ARTICLE_COLUMNS
from wirelake.sinks.store import KeyedTable
from wirelake.streaming import jobs as sj


def _land_out_of_order(replies, landing):
    """Land the newest third first, then the rest, then a repeat of some replies."""
    q = replies.approxQuantile("request_id", [1 / 3, 2 / 3], 0.0)
    newest = replies.where(F.col("request_id") > q[1])
    oldest = replies.where(F.col("request_id") <= q[0])
    middle = replies.where((F.col("request_id") > q[0]) & (F.col("request_id") <= q[1]))
    return [(f"{landing}/a", newest), (f"{landing}/b", oldest), (f"{landing}/c", middle), (f"{landing}/d", oldest.limit(5))]


def _run_in_steps(spark, replies, landing, job, root):
    steps = _land_out_of_order(replies, landing)
    for i, (path, part) in enumerate(steps):
        part.coalesce(1).write.parquet(path)
        if i % 2 == 1:
            stream = sj.landed_stream(spark, landing, schema=replies.schema, recursive=True, files_per_batch=1)
            job(stream, root).awaitTermination()
    stream = sj.landed_stream(spark, landing, schema=replies.schema, recursive=True, files_per_batch=1)
    job(stream, root).awaitTermination()


def test_headline_stream_equals_batch(spark, sf001, scratch):
    replies = spark.read.parquet(f"{sf001}/headline_replies.parquet")
    _run_in_steps(spark, replies, f"{scratch}/landing", sj.headline_stream, f"{scratch}/out")
    got = h.article_table(spark, f"{scratch}/out/articles").read().select(*ARTICLE_COLUMNS)
    assert rows_of(got) == rows_of(h.headlines_load(spark, sf001))


def test_price_stream_in_one_batch_equals_batch(spark, sf001, scratch):
    replies = spark.read.parquet(f"{sf001}/market_replies.parquet")
    replies.coalesce(1).write.parquet(f"{scratch}/landing/all")
    stream = sj.landed_stream(spark, f"{scratch}/landing", schema=replies.schema, recursive=True)
    sj.price_stream(stream, f"{scratch}/out").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out/prices").select(*mk.PRICE_COLUMNS)
    assert spark.read.parquet(f"{scratch}/out/prices_marks").count() > 0
    assert rows_of(got) == rows_of(mk.price_history_load(spark, sf001))


def test_price_stream_stores_each_day_once(spark, sf001, scratch):
    replies = spark.read.parquet(f"{sf001}/market_replies.parquet")
    _run_in_steps(spark, replies, f"{scratch}/landing", sj.price_stream, f"{scratch}/out")
    got = spark.read.parquet(f"{scratch}/out/prices")
    assert got.count() == got.select("ticker", "date").distinct().count()
    # Every stored day was later than the ticker's days already stored by earlier batches,
    # so the union of stored days covers each ticker's latest day.
    latest = mk.daily_prices(spark, sf001).groupBy("ticker").agg(F.max("date").alias("d"))
    stored = got.groupBy("ticker").agg(F.max("date").alias("d"))
    assert rows_of(latest) == rows_of(stored)


def test_feed_kv_stream_equals_batch(spark, sf001, scratch):
    replies = spark.read.parquet(f"{sf001}/feed_replies.parquet")
    _run_in_steps(spark, replies, f"{scratch}/landing", sj.feed_kv_stream, f"{scratch}/out")
    got = KeyedTable(spark, f"{scratch}/out/kv", "key", fd.LOAD_ORDER).read().select("key", "value")
    assert rows_of(got) == rows_of(fd.kv_write(spark, sf001))


def _landed_in_parts(spark, data_dir, table, scratch):
    """The landed table as a folder of several files."""
    spark.read.parquet(f"{data_dir}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    return scratch


def _landed_beside_partitions(spark, data_dir, table, scratch):
    """The landed table as one file, in a folder where another table is partitioned by a column."""
    spark.range(4).selectExpr("id", "id % 2 AS day").write.partitionBy("day").parquet(f"{scratch}/other.parquet")
    shutil.copy(f"{data_dir}/{table}.parquet", f"{scratch}/{table}.parquet")
    return scratch


def test_air_stream_reads_a_folder_of_files(spark, sf001, scratch):
    got = sj.air_quality_stream(spark, _landed_in_parts(spark, sf001, "air_replies", scratch))
    want = air.air_quality_flat(spark, sf001)
    assert got.columns == want.columns
    assert rows_of(got) == rows_of(want)


def test_air_stream_adds_one_file_to_each_date(spark, sf001, scratch):
    replies = spark.read.parquet(f"{sf001}/air_replies.parquet")
    # A made-up reply: one of the readings again, without its times, so that its date is null.
    undated = replies.where(F.col("body").contains('"aqius"')).limit(1).withColumns(
        {"request_id": F.col("request_id") + 1_000_000, "body": F.regexp_replace("body", '"ts"', '"at"')}
    )
    replies.unionByName(undated).repartition(6).write.parquet(f"{scratch}/air_replies.parquet")
    sj.air_stream(sj.landed_stream(spark, f"{scratch}/air_replies.parquet"), f"{scratch}/out").awaitTermination()
    want = air.air_quality_flat(spark, scratch)
    stored = spark.read.schema(want.schema).parquet(f"{scratch}/out/readings").select(*want.columns)
    assert rows_of(stored) == rows_of(want)
    assert stored.where("pollution_date IS NULL").count() > 0
    dates = [os.path.dirname(f) for f in glob.glob(f"{scratch}/out/readings/pollution_date=*/*.parquet")]
    assert len(dates) == len(set(dates)) > 1


def test_feed_stream_reads_a_folder_of_files(spark, sf001, scratch):
    got = sj.feed_kv_stream_query(spark, _landed_in_parts(spark, sf001, "feed_replies", scratch))
    assert rows_of(got) == rows_of(fd.kv_write(spark, sf001))


def test_headline_stream_reads_a_folder_of_files(spark, sf001, scratch):
    got = sj.headline_stream_upsert(spark, _landed_in_parts(spark, sf001, "headline_replies", scratch))
    assert rows_of(got) == rows_of(h.headlines_load(spark, sf001))


def test_price_stream_reads_a_folder_of_files(spark, sf001, scratch):
    got = sj.price_stream_watermark(spark, _landed_in_parts(spark, sf001, "market_replies", scratch))
    assert rows_of(got) == rows_of(mk.price_history_load(spark, sf001))


def test_feed_stream_reads_one_file_beside_a_partitioned_table(spark, sf001, scratch):
    got = sj.feed_kv_stream_query(spark, _landed_beside_partitions(spark, sf001, "feed_replies", scratch))
    assert rows_of(got) == rows_of(fd.kv_write(spark, sf001))


def test_headline_stream_reads_one_file_beside_a_partitioned_table(spark, sf001, scratch):
    got = sj.headline_stream_upsert(spark, _landed_beside_partitions(spark, sf001, "headline_replies", scratch))
    assert rows_of(got) == rows_of(h.headlines_load(spark, sf001))


def test_price_stream_reads_one_file_beside_a_partitioned_table(spark, sf001, scratch):
    got = sj.price_stream_watermark(spark, _landed_beside_partitions(spark, sf001, "market_replies", scratch))
    assert rows_of(got) == rows_of(mk.price_history_load(spark, sf001))
