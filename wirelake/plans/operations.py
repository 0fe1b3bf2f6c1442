"""Running the sources: the requests to send, how fetching has gone, and which publishers deliver."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelake.functions.urls import DEFAULT_SUFFIXES
from wirelake.operators.publishers import articles_per_publisher
from wirelake.plans.pages import links, listing_entries
from wirelake.session import prepare
from wirelake.sources import market
from wirelake.sources import requests as rq
from wirelake.sources.feeds import feed_items
from wirelake.sources.headlines import headline_articles
from wirelake.sources.replies import read_table

REPLY_TABLES = ["market_replies", "headline_replies", "feed_replies", "air_replies", "weather_replies"]
PAGE_TABLES = ["web_pages", "company_pages"]


def service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URL of every headline, air-quality and weather request, built from its parameters."""
    prepare(spark)
    headlines = read_table(spark, data_dir, "headline_replies").select(
        F.lit("headlines").alias("service"), "request_id",
        rq.headline_url(F.col("category"), F.col("lang"), F.col("country"), F.col("max_articles")).alias("url"),
    )
    air = read_table(spark, data_dir, "air_replies").select(
        F.lit("air").alias("service"), "request_id",
        rq.air_url(F.col("endpoint"), F.col("country"), F.col("state"), F.col("city")).alias("url"),
    )
    place = F.when(F.col("endpoint") == "geo", rq.geocoding_url(F.col("query")))
    weather = read_table(spark, data_dir, "weather_replies").select(
        F.lit("weather").alias("service"), "request_id",
        place.otherwise(rq.weather_url(F.col("endpoint"), F.col("lat"), F.col("lon"))).alias("url"),
    )
    return headlines.unionByName(air).unionByName(weather).distinct()


def fetch_outcomes(table: DataFrame, source: str) -> DataFrame:
    """One row per request of a landed table: whether it was answered and whether it was retried."""
    pages = "html" in table.columns
    text = F.col("html" if pages else "body")
    answered = (F.col("status") == 200) & text.rlike(r"[^ \t\n\r]")
    return table.select(
        F.lit(source).alias("source"),
        F.col("page_id" if pages else "request_id").alias("id"),
        "fetched_at",
        F.coalesce(answered, F.lit(False)).cast("int").alias("answered"),
        (F.lit(None) if pages else F.col("attempts") > 1).cast("int").alias("retried"),
    ).distinct()


def daily_health(outcomes: DataFrame) -> DataFrame:
    """Requests, failures, retries and the longest run of failures per source and day.

    Runs are found within each minute, so that a source's day is spread over many tasks; a day's
    minutes, 1,440 at most, are then joined up in order: a run goes on where one minute ends and the
    next begins with failures.
    """
    minute = F.date_trunc("minute", "fetched_at")
    order = Window.partitionBy("source", "minute").orderBy("fetched_at", "id")
    # Failures that follow the same number of answers are one run.
    runs = (
        outcomes.withColumn("minute", minute)
        .withColumn("run", F.sum("answered").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("source", "minute", "run")
        .agg(
            F.count("*").alias("requests"),
            F.sum("answered").alias("answered"),
            F.sum("retried").alias("retried"),
            F.sum(1 - F.col("answered")).alias("failures"),
        )
    )
    minutes = runs.groupBy("source", "minute").agg(
        F.sum("requests").alias("requests"),
        F.sum("answered").alias("answered"),
        F.sum("retried").alias("retried"),
        F.coalesce(F.max(F.when(F.col("run") == 0, F.col("failures"))), F.lit(0)).alias("opening"),
        F.max_by("failures", "run").alias("closing"),
        F.max("failures").alias("longest"),
    )
    days = minutes.groupBy("source", F.to_date("minute").alias("day")).agg(
        F.sum("requests").alias("requests"),
        F.sum("answered").alias("answered"),
        (F.sum("requests") - F.sum("answered")).alias("failed"),
        F.sum("retried").alias("retried"),
        F.sort_array(F.collect_list(F.struct("minute", "answered", "opening", "closing", "longest"))).alias("minutes"),
    )

    def join_up(state, m):
        joined = state["open"] + m["opening"]
        return F.struct(
            F.when(m["answered"] == 0, joined).otherwise(m["closing"]).alias("open"),
            F.greatest(state["longest"], joined, m["longest"]).alias("longest"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("open"), F.lit(0).cast("bigint").alias("longest"))
    longest = F.aggregate("minutes", start, join_up, lambda state: state["longest"])
    return days.withColumn("longest_failure", longest).drop("minutes")


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fetching went for every source and day."""
    prepare(spark)
    tables = [fetch_outcomes(read_table(spark, data_dir, t), t) for t in REPLY_TABLES + PAGE_TABLES]
    return daily_health(reduce(DataFrame.unionByName, tables))


def publisher_coverage(spark: SparkSession, data_dir: str, suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    """Articles of every publisher domain, told apart by public-suffix rules, in all and per source."""
    prepare(spark)

    def replies(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    # Links are counted once, so copies of a reply need not be removed first.
    delivered = {
        "headlines": headline_articles(replies("headline_replies"), dedupe=False).select("url"),
        "market_news": market.news_items(replies("market_replies"), dedupe=False).select("a.url"),
        "feeds": feed_items(replies("feed_replies"), dedupe=False).select("link"),
        "listings": links(listing_entries(replies("web_pages"))).select("url"),
    }
    rows = [df.toDF("link").select("link", *(F.lit(s == source).alias(s) for s in delivered)) for source, df in delivered.items()]
    return articles_per_publisher(reduce(DataFrame.unionByName, rows), suffixes)
