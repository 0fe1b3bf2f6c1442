"""Streaming jobs over folders of landed reply files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wirelake.plans.air import FLAT_COLUMNS
from wirelake.plans.articles import ARTICLE_COLUMNS, LOAD_ORDER
from wirelake.plans.feeds import link_records
from wirelake.plans.headlines import article_table, load_headlines
from wirelake.plans.market import PRICE_COLUMNS, load_prices
from wirelake.session import prepare, run_dir
from wirelake.sinks.kv import write_kv
from wirelake.sinks.series import MarkedSeriesTable
from wirelake.sinks.store import KeyedTable, hadoop_fs, path_exists
from wirelake.sources import air
from wirelake.sources.feeds import feed_items
from wirelake.sources.market import daily_prices
from wirelake.sources.replies import read_table


def landed_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    schema=None,
    recursive: bool = False,
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` whose names match ``file_glob``.

    Without ``schema`` it is taken from the files already there. ``files_per_batch`` bounds
    how many new files one micro-batch reads; ``recursive`` also reads files in sub-folders.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def headline_stream(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Upsert the articles of every micro-batch of headline replies into ``root/articles``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        load_headlines(batch, f"{root}/articles", f"{root}/rejects/batch={batch_id}")

    return _start(stream, sink, f"{root}/_progress", available_now)


def price_stream(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Append admitted daily prices of every micro-batch to ``root/prices``.

    Marks (the latest stored date per ticker) are kept with the store, so they persist across
    restarts; a replayed batch finds its rows already at or below the marks.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        load_prices(batch, f"{root}/prices")

    return _start(stream, sink, f"{root}/_progress", available_now)


def air_stream(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Append the readings of every micro-batch to ``root/readings`` (partitioned by date).

    Rows whose (request_id, rec_pos) is already stored are skipped, which makes a replayed
    micro-batch and a reply landed twice add nothing.
    """
    table = f"{root}/readings"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = air.flat(air.records(air.readings(batch))).select(*FLAT_COLUMNS).persist()
        try:
            if path_exists(spark, table):
                # Only the date partitions this micro-batch touches can hold its rows.
                dates = [r[0] for r in rows.select("pollution_date").distinct().collect()]
                touched = F.col("pollution_date").isin([d for d in dates if d is not None])
                if None in dates:
                    touched = touched | F.col("pollution_date").isNull()
                # A first batch without readings leaves a folder without files, so the schema is given.
                stored = spark.read.schema(rows.schema).parquet(table).where(touched).select("request_id", "rec_pos", "pollution_date")
                cond = (
                    (rows["request_id"] == stored["request_id"])
                    & (rows["rec_pos"] == stored["rec_pos"])
                    & rows["pollution_date"].eqNullSafe(stored["pollution_date"])
                )
                new = rows.join(stored, cond, "left_anti")
            else:
                new = rows
            # Brought together by date, a micro-batch adds one file to a date rather than one per task. A date too large for a task is split.
            new.hint("rebalance", "pollution_date").write.mode("append").partitionBy("pollution_date").parquet(table)
        finally:
            rows.unpersist()

    return _start(stream, sink, f"{root}/_progress", available_now)


def feed_kv_stream(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest record of every item link in ``root/kv`` from a stream of feed polls."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_kv(link_records(feed_items(batch, dedupe=False)), f"{root}/kv", LOAD_ORDER)

    return _start(stream, sink, f"{root}/_progress", available_now)


# ---- queries: each stream run over a landed table until it has been read -----------------


def table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stream of the landed table ``table``, which is one Parquet file or a folder of them."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    schema = read_table(spark, data_dir, table).schema
    fs, hpath = hadoop_fs(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return landed_stream(spark, path, "*", schema=schema)
    # Streams take a single file only by a pattern. The folder around it holds other tables, whose partitions are not this one's.
    return landed_stream(spark, f"{data_dir.rstrip('/')}/{{{table}}}.parquet", "*", schema=schema)


def _run(spark: SparkSession, data_dir: str, table: str, job, name: str) -> str:
    prepare(spark)
    root = run_dir(spark, name)
    job(table_stream(spark, data_dir, table), root).awaitTermination()
    return root


def headline_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article table after streaming every landed headline reply."""
    root = _run(spark, data_dir, "headline_replies", headline_stream, "headline-stream")
    return article_table(spark, f"{root}/articles").read().select(*ARTICLE_COLUMNS)


def price_stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price store after streaming every landed quote-service reply."""
    root = _run(spark, data_dir, "market_replies", price_stream, "price-stream")
    stored = MarkedSeriesTable(spark, f"{root}/prices", ["ticker"]).read()
    if stored is None:  # no price was admitted
        stored = daily_prices(read_table(spark, data_dir, "market_replies")).limit(0)
    return stored.select(*PRICE_COLUMNS)


def air_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table after streaming every landed air-quality reply."""
    root = _run(spark, data_dir, "air_replies", air_stream, "air-stream")
    empty = air.flat(air.records(air.readings(read_table(spark, data_dir, "air_replies")))).select(*FLAT_COLUMNS)
    stored = spark.read.schema(empty.schema).parquet(f"{root}/readings")  # a table without readings has no files
    return stored.select(*FLAT_COLUMNS)  # the column that parts the table is read last


def feed_kv_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key-value table after streaming every landed feed poll."""
    root = _run(spark, data_dir, "feed_replies", feed_kv_stream, "feed-kv-stream")
    return KeyedTable(spark, f"{root}/kv", "key", LOAD_ORDER).read().select("key", "value")

