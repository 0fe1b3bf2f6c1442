"""Combined jobs: the shared article table fed by two sources, the daily run, re-fetching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.plans import air, feeds, headlines, market, pages, weather
from wirelake.plans.articles import ARTICLE_COLUMNS, enrich
from wirelake.session import prepare, run_dir
from wirelake.sinks.kv import write_kv
from wirelake.sinks.store import KeyedTable, materialize
from wirelake.sources.fetch_log import landed_replies, serving_fetches
from wirelake.sources.headlines import headline_articles
from wirelake.sources.replies import read_table

# Load order across sources: landing time, then headline replies before listing pages.
SHARED_ORDER = ["fetched_at", "source_rank", "source_id", "pos"]


def shared_article_rows(headline_replies: DataFrame, web_pages: DataFrame) -> DataFrame:
    """Article rows of both sources with a common load order (copies of a reply collapse in
    the upsert, so replies are not de-duplicated first)."""
    h = headlines.shape_articles(headline_articles(headline_replies, dedupe=False)).select(
        "fetched_at", F.lit(0).alias("source_rank"), F.col("request_id").alias("source_id"), "pos", *ARTICLE_COLUMNS
    )
    listing = enrich(pages.listing_rows(web_pages))
    lrows = listing.select(
        "fetched_at", F.lit(1).alias("source_rank"), F.col("page_id").alias("source_id"), "pos", *ARTICLE_COLUMNS
    )
    return h.unionByName(lrows, allowMissingColumns=True)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One shared article table keyed on title, fed by headline search and listing pages."""
    prepare(spark)
    rows = shared_article_rows(read_table(spark, data_dir, "headline_replies"), read_table(spark, data_dir, "web_pages"))
    table = KeyedTable(spark, f"{run_dir(spark, 'shared-articles')}/articles", "title", SHARED_ORDER)
    return table.upsert(rows).select(*ARTICLE_COLUMNS)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every source job once into one run folder; return rows stored per table."""
    prepare(spark)
    root = run_dir(spark, "daily")

    def r(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    stored = {
        "articles": headlines.load_headlines(r("headline_replies"), f"{root}/articles", f"{root}/rejects/headlines"),
        "listing_articles": pages.load_listings(r("web_pages"), f"{root}/articles_listing", f"{root}/rejects/listings"),
        "prices": market.load_prices(r("market_replies"), f"{root}/market/prices"),
        "news_articles": market.load_news(r("market_replies"), f"{root}/market/news"),
        "fulltext_articles": feeds.load_fulltext(
            feeds.feed_items(r("feed_replies")).where(F.col("feed_url").endswith(feeds.FULLTEXT_FEED_SUFFIX)),
            r("web_pages"),
            f"{root}/fulltext",
            f"{root}/rejects/fulltext",
        ),
        "air_readings": air.load_readings(r("air_replies"), f"{root}/air"),
    }
    for series, df in market.load_rates(r("market_replies"), f"{root}/market/rates").items():
        stored[series] = df
    rates_items = feeds.feed_items(r("feed_replies")).where(F.col("feed_url").contains(feeds.RATES_FEED_MARK))
    stored["rates_kv"] = write_kv(feeds.rates_records(rates_items), f"{root}/rates_kv", feeds.LOAD_ORDER)
    for name, df in weather.load_weather(r("weather_replies"), f"{root}/weather").items():
        stored[f"weather_{name}"] = df
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in stored.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed reply of every requested URL of all services, after at most ten tries each."""
    prepare(spark)
    requests, tries = (read_table(spark, data_dir, name) for name in ("fetch_requests", "fetch_tries"))
    return landed_replies(requests, tries).drop("succeeded")


def shared_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with the reply it gets when requests for one URL within an hour share a fetch."""
    prepare(spark)
    requests, tries = (read_table(spark, data_dir, name) for name in ("fetch_requests", "fetch_tries"))
    replies = materialize(landed_replies(requests, tries), "replies")
    served = serving_fetches(requests, replies, minutes=60)
    answers = replies.select(F.col("request_id").alias("fetch_id"), "status", "body", "error")
    return served.join(answers, "fetch_id").select("request_id", "url", "fetch_id", "status", "body", "error")
