"""Market loads checked against straightforward Python replays of the same rules."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from wirelake.plans import market as mk


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def _fetched(spark, data):
    return {r.request_id: r.fetched_at for r in spark.read.parquet(f"{data}/market_replies.parquet").collect()}


def _ordered(spark, data, rows, *extra):
    at = _fetched(spark, data)
    return sorted(rows, key=lambda r: (at[r.request_id], r.request_id, *[getattr(r, e) for e in extra]))


def test_admission_and_children(spark, data):
    main = _ordered(spark, data, mk.news_main(spark, data).collect(), "pos")
    seen, admitted = set(), set()
    for r in main:
        if r.title not in seen:
            seen.add(r.title)
            admitted.add((r.request_id, r.pos))
    kids = mk.news_ticker_sentiment(spark, data).collect()
    want = {(k.request_id, k.pos, k.tpos) for k in kids if (k.request_id, k.pos) in admitted}
    got = {(k.request_id, k.pos, k.tpos) for k in mk.admitted_children(spark, data).collect()}
    assert got == want
    store = mk.market_news_load(spark, data)
    assert store.count() == len(admitted)


def test_unique_insert_keeps_first_row_per_key(spark, data):
    topics = _ordered(spark, data, mk.news_topics(spark, data).collect(), "pos", "topic_pos")
    want = {}
    for t in topics:
        want.setdefault((t.title, t.time_published, t.topic), t.relevance_score)
    got = {(r.title, r.time_published, r.topic): r.relevance_score for r in mk.unique_insert_query(spark, data).collect()}
    assert got == want


def test_sentiment_bands_over_the_data(spark, data):
    for r in mk.sentiment_bands(spark, data).collect():
        parts = [p.strip() for p in r.definition.split(";") if p.strip()]
        part = parts[r.band_pos]
        nums = [float(x) for x in re.findall(r"[-+]?\d*\.\d+", part)]
        assert r.sentiment == part.rsplit(":", 1)[-1].strip()
        if r.band_pos == 0:
            assert (r.lower_bound, r.upper_bound) == (None, nums[0])
        elif r.band_pos == len(parts) - 1:
            assert (r.lower_bound, r.upper_bound) == (nums[0], None)
        else:
            assert (r.lower_bound, r.upper_bound) == (nums[0], nums[1])


def test_latest_n(spark, sf001):
    store = mk.price_history_load(spark, sf001).collect()
    want = sorted(store, key=lambda r: (-r.date.toordinal(), r.ticker.encode()))[:10]
    got = mk.latest_n_query(spark, sf001).collect()
    assert [(r.ticker, r.date, r.close) for r in got] == [(r.ticker, r.date, r.close) for r in want]


def test_rate_series_load(spark, data):
    at = _fetched(spark, data)
    rows = mk.percent_series(spark, data).collect()
    by_reply = {}
    for r in rows:
        by_reply.setdefault((r.series, r.request_id), []).append(r)
    marks, want = {}, {}
    for (series, rid) in sorted(by_reply, key=lambda k: (at[k[1]], k[1])):
        reply = by_reply[(series, rid)]
        mark = marks.get(series)
        for r in reply:
            if r.date is not None and (mark is None or r.date > mark):
                want.setdefault((series, r.date), r.value)
        dates = [r.date for r in reply if r.date is not None]
        if dates:
            marks[series] = max([d for d in [mark] if d is not None] + dates)
    got = {(r.series, r.date): r.value for r in mk.rate_series_load(spark, data).collect()}
    assert got == want


def test_filter_documents(spark, sf001):
    store = mk.market_news_load(spark, sf001)
    got = mk.select_documents(store, F.col("source_domain"), equals="www.tidewaterpost.test")
    assert got.count() == store.where("source_domain = 'www.tidewaterpost.test'").count()
    some = [r.source_domain for r in store.select("source_domain").distinct().limit(2).collect()]
    picked = mk.select_documents(store, F.col("source_domain"), isin=some)
    assert picked.count() == store.where(F.col("source_domain").isin(*some)).count()


def test_quarantine_writes_good_and_rejects(spark, sf001, scratch):
    replies = spark.read.parquet(f"{sf001}/market_replies.parquet")
    counts = mk.quarantine(replies, f"{scratch}/good", f"{scratch}/bad").collect()[0]
    assert counts.good + counts.rejected == replies.select("request_id").distinct().count()
    assert spark.read.parquet(f"{scratch}/bad").where("reason is null").count() == 0
