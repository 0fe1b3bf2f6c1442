"""Feed jobs: RSS polls -> items -> articles, key-value records and article tables.

Three loads use the same items: the full-text market feed is upserted on title with bodies
from fetched article pages; the lending-rate feed is written as JSON records under
positional keys; every item is kept as the latest JSON record of its link.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.functions.times import iso_text, parse_rfc822
from wirelake.functions.urls import authority, publisher_name
from wirelake.plans.articles import ARTICLE_COLUMNS, LOAD_ORDER, enrich, split_published
from wirelake.plans.pages import attach_bodies as attach_page_bodies
from wirelake.session import prepare, run_dir
from wirelake.sinks.kv import json_value, write_kv
from wirelake.sinks.store import KeyedTable, append_parquet, materialize
from wirelake.sources.feeds import feed_items
from wirelake.sources.replies import read_table

REPLIES = "feed_replies"
PAGES = "web_pages"
FULLTEXT_FEED_SUFFIX = "/rss/markets.xml"
RATES_FEED_MARK = "rates."
RATES_KEY_PREFIX = "teblr"
BATCH_CUTOFF = datetime(2024, 7, 1, tzinfo=timezone.utc)

FEED_ARTICLE_COLUMNS = ["request_id", "pos"] + ARTICLE_COLUMNS[:10]
KV_RECORD_MEMBERS = ["feed_url", "title", "link", "description", "pub_date", "guid"]


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return feed_items(read_table(spark, data_dir, REPLIES))


def shape_feed_articles(items: DataFrame) -> DataFrame:
    """Items in the shared article layout: the summary is both description and content."""
    shaped = items.select(
        "fetched_at",
        "request_id",
        "pos",
        "title",
        F.col("description"),
        F.col("description").alias("content"),
        F.col("link").alias("url"),
        F.lit("").alias("image"),
        parse_rfc822(F.col("pub_date")).alias("publishedAt"),
        publisher_name(F.col("link")).alias("name"),
        authority(F.col("link")).alias("domainName"),
    )
    return split_published(shaped)


def positional_keys(items: DataFrame, prefix: str = RATES_KEY_PREFIX) -> DataFrame:
    """Key ``prefix_yyyyMMddHHmmss_NN`` per item: the poll time and the item's row number.

    Each poll is one batch whose rows are its items in feed order, so the row number is the
    item position; it is zero-padded to at least two digits.
    """
    key = F.concat_ws(
        "_",
        F.lit(prefix),
        F.date_format("fetched_at", "yyyyMMddHHmmss"),
        F.format_string("%02d", F.col("pos")),
    )
    return items.withColumn("key", key)


def temporal_to_iso(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Render instants as ISO text with a ``+00:00`` offset and dates as ``yyyy-MM-dd``.

    Only ``columns`` are rendered when given, otherwise every temporal column. Wall-clock
    (TIMESTAMP_NTZ) columns and times of day already held as text are left alone.
    """
    out = {}
    for field in df.schema.fields:
        if columns is not None and field.name not in columns:
            continue
        t = field.dataType.typeName()
        if t == "timestamp":
            out[field.name] = iso_text(F.col(field.name))
        elif t == "date":
            out[field.name] = F.date_format(F.col(field.name), "yyyy-MM-dd")
    return df.withColumns(out)


# ---- load jobs -------------------------------------------------------------------------------


def load_fulltext(items: DataFrame, pages: DataFrame, store_path: str, rejects_path: str) -> DataFrame:
    """Upsert full-text feed items, with bodies from fetched pages, into the article table."""
    bodies = materialize(attach_page_bodies(items.select(F.col("link")), pages), "bodies")
    append_parquet(
        bodies.where(F.col("content").isNull()).select(
            "link", "page_id", F.when(F.col("page_id").isNull(), "no_page").otherwise("no_body").alias("reason")
        ),
        rejects_path,
    )
    shaped = shape_feed_articles(items).drop("content")
    with_body = shaped.join(bodies.select(F.col("link").alias("url"), "content"), "url", "left")
    batch = enrich(with_body).select(*LOAD_ORDER, *ARTICLE_COLUMNS)
    return KeyedTable(items.sparkSession, store_path, "title", LOAD_ORDER).upsert(batch)


def rates_records(items: DataFrame) -> DataFrame:
    """Lending-rate items as ``(key, value)`` JSON article records with their write order."""
    keyed = positional_keys(enrich(shape_feed_articles(items)))
    rendered = temporal_to_iso(keyed, ARTICLE_COLUMNS)
    return rendered.select("key", json_value(*ARTICLE_COLUMNS).alias("value"), *LOAD_ORDER)


def link_records(items: DataFrame) -> DataFrame:
    """Every item with a link as ``(key = link, value = JSON record)`` with its write order."""
    return items.where(F.col("link").isNotNull()).select(
        F.col("link").alias("key"), json_value(*KV_RECORD_MEMBERS).alias("value"), *LOAD_ORDER
    )


# ---- queries over landed feed_replies ---------------------------------------------------------


def rss_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed item in feed order."""
    return _items(spark, data_dir).select(
        "request_id", "feed_url", "fetched_at", "pos", "title", "link", "description", "pub_date", "guid"
    )


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct publish-date text with the instant it denotes."""
    dates = _items(spark, data_dir).select("pub_date").where(F.col("pub_date").isNotNull()).distinct()
    return dates.withColumn("ts", parse_rfc822(F.col("pub_date")))


def publisher_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct item link with its publisher domain and display name."""
    links = _items(spark, data_dir).select("link").where(F.col("link").isNotNull()).distinct()
    return links.select("link", authority(F.col("link")).alias("domainName"), publisher_name(F.col("link")).alias("name"))


def rss_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed item in the shared article layout."""
    return shape_feed_articles(_items(spark, data_dir)).select(*FEED_ARTICLE_COLUMNS)


def temporal_to_iso_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temporal columns of feed articles rendered as ISO text."""
    a = shape_feed_articles(_items(spark, data_dir))
    return temporal_to_iso(a.select("request_id", "pos", "publishedAt", "publishedDate", "publishedTime"))


def record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional keys of the lending-rate feed items."""
    items = _items(spark, data_dir).where(F.col("feed_url").contains(RATES_FEED_MARK))
    return positional_keys(items).select("request_id", "pos", "key")


def rss_kv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key-value store after writing every lending-rate item record (copies of a poll
    collapse in the key-value upsert)."""
    prepare(spark)
    items = feed_items(read_table(spark, data_dir, REPLIES), dedupe=False).where(
        F.col("feed_url").contains(RATES_FEED_MARK)
    )
    return write_kv(rates_records(items), f"{run_dir(spark, 'rates-kv')}/kv", LOAD_ORDER).select("key", "value")


def kv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest JSON record of every item link.

    Copies of a poll give identical records with the same write order, which the key-value
    upsert collapses, so polls are not de-duplicated separately.
    """
    prepare(spark)
    items = feed_items(read_table(spark, data_dir, REPLIES), dedupe=False)
    return write_kv(link_records(items), f"{run_dir(spark, 'links-kv')}/kv", LOAD_ORDER).select("key", "value")


def _feed_batches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    a = shape_feed_articles(_items(spark, data_dir))
    before = F.col("fetched_at") < F.lit(BATCH_CUTOFF)
    return a.where(before), a.where(~before)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table created by the first batch of feed articles with each batch appended."""
    path = f"{run_dir(spark, 'append')}/articles"
    for batch in _feed_batches(spark, data_dir):
        append_parquet(batch.select(*FEED_ARTICLE_COLUMNS), path)
    return spark.read.parquet(path)


def table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed articles upserted on url in two batches; the last row per url wins."""
    table = KeyedTable(spark, f"{run_dir(spark, 'upsert')}/articles", "url", LOAD_ORDER)
    for batch in _feed_batches(spark, data_dir):
        table.upsert(batch.select("fetched_at", *FEED_ARTICLE_COLUMNS))
    return table.read().select(*FEED_ARTICLE_COLUMNS)


def attach_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each full-text feed link with its chosen fetched page and body text."""
    items = _items(spark, data_dir).where(F.col("feed_url").endswith(FULLTEXT_FEED_SUFFIX))
    return attach_page_bodies(items.select("link"), read_table(spark, data_dir, PAGES))


def rss_fulltext_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article table after loading the full-text market feed with page bodies (copies of
    a poll collapse in the upsert on title)."""
    prepare(spark)
    items = feed_items(read_table(spark, data_dir, REPLIES), dedupe=False).where(
        F.col("feed_url").endswith(FULLTEXT_FEED_SUFFIX)
    )
    out = run_dir(spark, "fulltext")
    pages = read_table(spark, data_dir, PAGES)
    return load_fulltext(items, pages, f"{out}/articles", f"{out}/rejects").select(*ARTICLE_COLUMNS)
