"""Replies that are valid but unusual, and numbers that only look like some. All bodies are made up."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wirelake.functions.html import parse_html
from wirelake.plans.headlines import headline_rejects
from wirelake.sources import companies, market
from wirelake.sources.feeds import feed_items
from wirelake.sources.headlines import headline_articles
from wirelake.sources.market import decimal, market_requests
from wirelake.sources.replies import read_table
from wirelake.streaming.jobs import air_quality_stream

AT = datetime(2024, 5, 1)


def test_white_space_around_json_changes_nothing(spark, sf0001):
    replies = read_table(spark, sf0001, "headline_replies")
    padded = replies.withColumn("body", F.concat(F.lit("\n\t "), "body", F.lit("\r\n")))
    plain = headline_articles(replies)
    assert plain.count() > 0
    assert headline_articles(padded).count() == plain.count()


@pytest.mark.parametrize(
    ("before", "after", "rows"),
    [
        ("<?xml version='1.0'?>\n<?xml-stylesheet href='a.xsl'?>\n", "", 1),
        ("<?xml version='1.0'?><!DOCTYPE rss PUBLIC '-//X//DTD RSS//EN' 'rss.dtd'>\n", "", 1),
        ("<!DOCTYPE rss [<!ELEMENT rss ANY>]><!-- c -->", "<?end?>", 1),
        ("<!DOCTYPE html><html>", "</html>", 0),
        ("", "", 1), ("\n", "\n\t", 1), ("﻿<?xml version='1.0'?>\n<!-- a -->", "\n<!-- b -->\n", 1), ("", "</x>", 0),
    ],
)
def test_text_around_a_feed(spark, before, after, rows):
    body = f"{before}<rss version='2.0'><channel><item><title>T</title></item></channel></rss>{after}"
    polls = spark.createDataFrame([(1, "u", AT, body)], "request_id long, feed_url string, fetched_at timestamp, body string")
    assert [r.title for r in feed_items(polls).collect()] == ["T"] * rows


def test_only_decimal_digits_are_numbers(spark):
    texts = ["1.5", "-2", " .5", "1e3", "NaN", "Infinity", "3d", "1f", ".", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(decimal(F.col("t")).alias("n")).collect()
    assert [r.n for r in found] == [1.5, -2.0, 0.5, 1000.0] + [None] * 7


def test_unknown_marked_section_is_a_comment():
    page = parse_html("<p>one</p><![foo[x]]><p>two</p>")
    assert [e.tag for e in page.children if not isinstance(e, str)] == ["p", "p"]


def test_no_request_without_a_symbol(spark):
    wanted = [("TIME_SERIES_DAILY", None, AT), ("NEWS_SENTIMENT", None, AT), ("INFLATION", None, AT)]
    urls = market_requests(spark.createDataFrame(wanted, "function string, symbol string, as_of timestamp")).collect()
    assert [r.url is None for r in urls] == [True, True, False]


def test_odd_numbers_are_no_prices_scores_or_rates(spark):
    day = {f"{i}. {name}": value for i, (name, value) in enumerate(dict(open="NaN", high="3d", low="Infinity", close="1.5", volume="7").items(), 1)}
    prices = {"Meta Data": {"2. Symbol": "X", "3. Last Refreshed": "2024-05-01"}, "Time Series (Daily)": {"2024-05-01": day}}
    news = {"sentiment_score_definition": "x", "feed": [{"title": "T", "overall_sentiment_score": "2f", "topics": [], "ticker_sentiment": []}]}
    rates = {"data": [{"date": "2024-05-02", "value": "NaN"}, {"date": "2024-05-01", "value": "4"}]}
    bodies = [("TIME_SERIES_DAILY", "X", prices), ("NEWS_SENTIMENT", "X", news), ("INFLATION", None, rates)]
    rows = [(i, f, s, AT, 200, json.dumps(body)) for i, (f, s, body) in enumerate(bodies)]
    replies = spark.createDataFrame(rows, "request_id long, function string, symbol string, fetched_at timestamp, status int, body string")
    [price] = market.daily_prices(replies).collect()
    assert (price.open, price.high, price.low, price.close) == (None, None, None, 1.5)
    assert [r.overall_sentiment_score for r in market.news_main(market.news_items(replies)).collect()] == [None]
    assert [str(r["_reply_max"]) for r in market.rate_reply_maxima(replies).collect()] == ["2024-05-01"]


def test_a_loaded_reply_is_not_rejected(spark):
    some, none = '{"articles": [{"title": "T"}]}', '{"articles": []}'
    rows = [(1, AT, 500, None, some), (2, AT, 200, None, some), (3, AT, 500, None, none), (4, AT, 200, None, none), (5, AT, 500, "x", None)]
    replies = spark.createDataFrame(rows, "request_id long, fetched_at timestamp, status int, error string, body string")
    assert {r.request_id: r.reason for r in headline_rejects(replies).collect()} == {3: "http_status", 5: "no_response"}


def test_an_empty_table_row_is_only_rejected(spark):
    kinds = "page_id long, ticker string, dataset string, fetched_at timestamp, status int, html string"
    html = "<table><thead><tr><th>Item</th></tr></thead><tbody><tr></tr></tbody></table>"
    page = spark.createDataFrame([(1, "X", "fin_is", AT, 200, html)], kinds)
    assert companies.statement_long(companies.statement_rows(page)).count() == 0


def test_a_stream_of_catalog_replies_has_no_readings(spark, sf0001, scratch):
    catalog = read_table(spark, sf0001, "air_replies").where(F.col("endpoint") != "city")
    pq.write_table(catalog.toArrow(), f"{scratch}/air_replies.parquet")
    found = air_quality_stream(spark, scratch)
    assert found.count() == 0 and "pollution_date" in found.columns
