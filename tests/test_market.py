"""Market data job checked against DuckDB reference SQL and by load properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, duck, rows_of
from wirelake.plans import market as mk
from wirelake.plans.sql import reference_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    import os

    d = os.path.join(data_root, request.param)
    return d, duck(d)


def test_quarantine_reasons(spark, data):
    d, con = data
    assert_same(mk.quarantine_failures(spark, d), con, reference_sql("market_reply_reasons"))


def test_daily_prices(spark, data):
    d, con = data
    assert_same(mk.daily_prices(spark, d), con, reference_sql("market_daily_prices"))


def test_percent_series(spark, data):
    d, con = data
    assert_same(mk.percent_series(spark, d), con, reference_sql("market_percent_series"))


def test_news_children(spark, data):
    d, con = data
    assert_same(
        mk.news_ticker_sentiment(spark, d),
        con,
        reference_sql("market_news_ticker_sentiment", items="market_news_items"),
    )
    assert_same(mk.news_topics(spark, d), con, reference_sql("market_news_topics", items="market_news_items"))


def test_price_history(spark, data):
    d, con = data
    assert_same(mk.price_history_load(spark, d), con, reference_sql("market_price_history", prices="market_daily_prices"))


def test_price_load_rerun_adds_nothing(spark, sf001, scratch):
    replies = spark.read.parquet(f"{sf001}/market_replies.parquet")
    first = rows_of(mk.load_prices(replies, f"{scratch}/prices"))
    again = rows_of(mk.load_prices(replies, f"{scratch}/prices"))
    assert first == again


def test_price_load_in_two_batches_equals_one(spark, sf001, scratch):
    replies = spark.read.parquet(f"{sf001}/market_replies.parquet")
    cut = F.col("fetched_at") < F.lit("2024-07-01 00:00:00").cast("timestamp")
    mk.load_prices(replies.where(cut), f"{scratch}/two")
    two = rows_of(mk.load_prices(replies.where(~cut), f"{scratch}/two"))
    one = rows_of(mk.load_prices(replies, f"{scratch}/one"))
    assert two == one


def test_rows_after_watermark_marks_are_per_ticker(spark, sf001):
    out = mk.rows_after_watermark(spark, sf001)
    rows = mk.daily_prices(spark, sf001)
    replies = spark.read.parquet(f"{sf001}/market_replies.parquet").select("request_id", "fetched_at").distinct()
    rows = rows.join(replies, "request_id")
    stored = rows.where(F.col("fetched_at") < F.lit("2024-07-01 00:00:00").cast("timestamp"))
    batch = rows.where(F.col("fetched_at") >= F.lit("2024-07-01 00:00:00").cast("timestamp"))
    mark = {r["ticker"]: r["m"] for r in stored.groupBy("ticker").agg(F.max("date").alias("m")).collect()}
    want = sorted(
        (r["request_id"], r["date"])
        for r in batch.collect()
        if mark.get(r["ticker"]) is None or r["date"] > mark[r["ticker"]]
    )
    assert sorted((r["request_id"], r["date"]) for r in out.collect()) == want


def test_unseen_and_unique_insert(spark, sf001):
    main = mk.news_main(spark, sf001).join(
        spark.read.parquet(f"{sf001}/market_replies.parquet").select("request_id", "fetched_at").distinct(),
        "request_id",
    )
    rows = sorted(main.collect(), key=lambda r: (r["fetched_at"], r["request_id"], r["pos"]))
    cutoff = mk.DEFAULT_CUTOFF.replace(tzinfo=None)
    stored = {r["title"] for r in rows if r["fetched_at"].replace(tzinfo=None) < cutoff}
    seen, want = set(), []
    for r in rows:
        if r["fetched_at"].replace(tzinfo=None) >= cutoff and r["title"] not in stored and r["title"] not in seen:
            seen.add(r["title"])
            want.append((r["request_id"], r["pos"]))
    got = sorted((r["request_id"], r["pos"]) for r in mk.unseen_articles(spark, sf001).collect())
    assert got == sorted(want)


def test_seed_gives_the_earliest_definition(spark, sf001):
    bands = {r["sentiment"]: (r["lower_bound"], r["upper_bound"]) for r in mk.seed_if_absent(spark, sf001).collect()}
    assert set(bands) == {"Bearish", "Somewhat-Bearish", "Neutral", "Somewhat_Bullish", "Bullish"}
    assert bands["Bearish"][0] is None and bands["Bullish"][1] is None


def test_sentiment_bands_parse(spark):
    text = "x <= -0.5: Bearish; -0.5 < x <= -0.2: Mid; ; x >= 0.5: Bullish"
    df = spark.createDataFrame([(text,)], "definition string")
    out = df.select(F.inline(mk.m.sentiment_bands(F.col("definition")))).collect()
    assert [(r.band_pos, r.sentiment, r.lower_bound, r.upper_bound) for r in out] == [
        (0, "Bearish", None, -0.5),
        (1, "Mid", -0.5, -0.2),
        (2, "Bullish", 0.5, None),
    ]


def test_news_load_admits_each_title_once_and_rerun_adds_nothing(spark, sf001, scratch):
    replies = spark.read.parquet(f"{sf001}/market_replies.parquet")
    first = mk.load_news(replies, scratch)
    n = first.count()
    assert n == first.select("title").distinct().count() + (first.where("title is null").count() and 0)
    again = mk.load_news(replies, scratch)
    assert again.count() == n
    topics = spark.read.parquet(f"{scratch}/topics")
    assert topics.count() == topics.select("title", "time_published", "topic").distinct().count()


def test_market_requests_rebuild_landed_urls(spark, sf001):
    out = mk.market_scan(spark, sf001)
    landed = spark.read.parquet(f"{sf001}/market_replies.parquet")
    joined = out.join(landed, (out.function == landed.function) & out.symbol.eqNullSafe(landed.symbol) & (out.as_of == landed.fetched_at))
    assert joined.where(out.url != landed.url).count() == 0


NEWS_ARTICLES = "market_news_articles(items=market_news_items)"


def test_marks_survive_a_run_that_died_before_refreshing_them(spark, sf001, scratch):
    from wirelake.sinks.series import MarkedSeriesTable

    replies = spark.read.parquet(f"{sf001}/market_replies.parquet")
    cut = F.col("fetched_at") < F.lit("2024-07-01 00:00:00").cast("timestamp")
    mk.load_prices(replies.where(cut), f"{scratch}/p")
    # Simulate a load whose rows were appended but whose mark refresh never happened.
    table = MarkedSeriesTable(spark, f"{scratch}/p", ["ticker"])
    late = mk.m.daily_prices(replies.where(~cut))
    stale = table.marks()
    from wirelake.operators.watermark import admit_in_reply_order

    admitted = admit_in_reply_order(late, ["ticker"], ["fetched_at", "request_id"], stored=stale)
    admitted.select(*mk.PRICE_COLUMNS).withColumn("load", F.lit(99)).write.mode("append").partitionBy("load").parquet(f"{scratch}/p")
    again = rows_of(mk.load_prices(replies.where(~cut), f"{scratch}/p"))
    assert again == rows_of(mk.price_history_load(spark, sf001))
