"""Reports over several sources, each compared with a plain Python reading of the same rows."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from wirelake.plans import financials as fi
from wirelake.plans import market as mk
from wirelake.plans import operations as op
from wirelake.plans import weather as wp
from wirelake.sources import requests as rq


def _close(a, b):
    return (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


def test_service_requests_follow_their_parameters(spark, sf001):
    def enc(text):
        return quote(text, safe="-._~")

    def num(x):
        text = format(Decimal(repr(x)), "f")
        return text.rstrip("0").rstrip(".") if "." in text else text

    want = {}
    for r in spark.read.parquet(f"{sf001}/headline_replies.parquet").collect():
        want["headlines", r.request_id] = (
            f"https://api.headlinehub.test/v4/top-headlines?category={enc(r.category)}&lang={enc(r.lang)}"
            f"&country={enc(r.country)}&max={r.max_articles}"
        )
    for r in spark.read.parquet(f"{sf001}/air_replies.parquet").collect():
        needed = {"countries": [], "states": ["country"], "cities": ["state", "country"], "city": ["city", "state", "country"]}
        values = [(p, r[p]) for p in needed[r.endpoint]]
        query = "&".join(f"{p}={enc(v)}" for p, v in values if v is not None)
        url = f"http://api.airgauge.test/v2/{r.endpoint}" + (f"?{query}" if values else "")
        want["air", r.request_id] = None if any(v is None for _, v in values) else url
    for r in spark.read.parquet(f"{sf001}/weather_replies.parquet").collect():
        if r.endpoint == "geo":
            url = f"http://api.skycast.test/geo/1.0/direct?q={enc(r['query'])}&limit=5"
        else:
            url = f"https://api.skycast.test/data/2.5/{r.endpoint}?lat={num(r.lat)}&lon={num(r.lon)}&units=metric"
        want["weather", r.request_id] = url
    got = op.service_requests(spark, sf001).collect()
    assert len(got) == len(want)
    assert {(r.service, r.request_id): r.url for r in got} == want


def test_request_urls_from_own_values(spark):
    row = spark.range(1).select(
        rq.headline_url().alias("plain"),
        rq.headline_url("a b*~é", country=F.lit(None)).alias("missing"),
        rq.geocoding_url("São *~,BR").alias("geo"),
        rq.weather_url("weather", 20.0, -0.00001).alias("small"),
        rq.weather_url("weather", 100.0, 0.0).alias("round"),
        rq.weather_url("tides", 1.0, 1.0).alias("unknown"),
        rq.air_url("states", country="New Land").alias("states"),
    ).first()
    assert row.plain.endswith("?category=technology&lang=en&country=us&max=10")
    assert row.missing is None and row.unknown is None
    assert row.geo.endswith("?q=S%C3%A3o%20%2A~%2CBR&limit=5")
    assert row.small.endswith("?lat=20&lon=-0.00001&units=metric")
    assert row.round.endswith("?lat=100&lon=0&units=metric")
    assert row.states.endswith("states?country=New%20Land")


def test_runs_of_failures_go_on_over_minutes(spark):
    # Made-up outcomes: 1 is an answer, 0 a failure; a quarter of the gaps cross a minute.
    pattern = [0, 0, 1, 0, 0, 0, 0, 0, 1, 1, 0, 1, 0, 0, 0]
    for shift in (0, 7, 59):
        at = datetime(2024, 3, 1, 10, 0, shift)
        rows = []
        for i, answered in enumerate(pattern):
            rows.append(("feed", i, at, answered, i % 2))
            at += timedelta(seconds=[0, 20, 61, 5][i % 4])
        outcomes = spark.createDataFrame(rows, "source string, id long, fetched_at timestamp, answered int, retried int")
        (day,) = op.daily_health(outcomes).collect()
        assert (day.requests, day.answered, day.failed, day.retried, day.longest_failure) == (15, 4, 11, 7, 5)


def test_source_health_adds_up(spark, sf001):
    got = {(r.source, r.day): r for r in op.source_health(spark, sf001).collect()}
    for table in (*op.REPLY_TABLES, *op.PAGE_TABLES):
        days = defaultdict(dict)
        for r in spark.read.parquet(f"{sf001}/{table}.parquet").collect():
            text = r["html"] if "html" in r else r["body"]
            key = r["page_id"] if "page_id" in r else r["request_id"]
            days[r.fetched_at.astimezone(timezone.utc).date()][r.fetched_at, key] = (
                r.status == 200 and bool((text or "").strip(" \t\r\n"))
            )
        assert {d for s, d in got if s == table} == set(days)
        for day, requests in days.items():
            run = longest = 0
            for _, answered in sorted(requests.items()):
                run = 0 if answered else run + 1
                longest = max(longest, run)
            r = got[table, day]
            assert (r.requests, r.answered, r.longest_failure) == (len(requests), sum(requests.values()), longest)
            assert r.failed == r.requests - r.answered
            assert (r.retried is None) == (table in op.PAGE_TABLES)


def test_price_restatements(spark, sf001):
    days = defaultdict(list)
    for r in mk.daily_prices(spark, sf001).join(
        spark.read.parquet(f"{sf001}/market_replies.parquet").select("request_id", "fetched_at").distinct(), "request_id"
    ).collect():
        days[r.ticker, r.date].append(r)
    want = {}
    for key, rows in days.items():
        versions = {(r.open, r.high, r.low, r.close, r.volume) for r in rows}
        if None in key or len(versions) == 1:
            continue
        rows.sort(key=lambda r: (r.last_refreshed or datetime.min, r.fetched_at, r.request_id))
        want[key] = (len(versions), rows[0].close, rows[-1].close)
    got = {(r.ticker, r.date): r for r in mk.price_restatements(spark, sf001).collect()}
    assert want and {k: (r.versions, r.first_close, r.latest_close) for k, r in got.items()} == want
    assert all(_close(r.change, r.latest_close / r.first_close - 1) for r in got.values())


def test_news_price_reaction(spark, sf001):
    closes = defaultdict(dict)
    for r in mk.price_history_load(spark, sf001).where("close is not null").collect():
        closes[r.ticker][r.date] = r.close
    fetched = {r.request_id: r.fetched_at for r in spark.read.parquet(f"{sf001}/market_replies.parquet").select("request_id", "fetched_at").collect()}
    seen, days = set(), defaultdict(list)
    news = mk.admitted_children(spark, sf001).collect()
    for r in sorted(news, key=lambda r: (fetched[r.request_id], r.request_id, r.pos, r.tpos)):
        if None in (r.ticker, r.time_published, r.relevance_score, r.ticker_sentiment_score):
            continue
        if (r.title, r.time_published, r.ticker) not in seen:
            seen.add((r.title, r.time_published, r.ticker))
            days[r.ticker, r.time_published.date()].append(r)
    got = {(r.ticker, r.day): r for r in mk.news_price_reaction(spark, sf001).collect()}
    assert set(got) == set(days)
    for (ticker, day), rows in days.items():
        r, prices = got[ticker, day], closes.get(ticker, {})
        weights = sum(x.relevance_score for x in rows)
        mean = sum(x.relevance_score * x.ticker_sentiment_score for x in rows) / weights if weights else None
        later = min((d for d in prices if d > day), default=None)
        base = max((d for d in prices if d <= day), default=None)
        change = prices[later] / prices[base] - 1 if later and base else None
        assert (r.articles, r.next_day) == (len(rows), later)
        assert _close(r.sentiment, mean) and _close(r.price_change, change)
    assert any(r.price_change is not None for r in got.values())


@pytest.fixture()
def weather_rows(spark):
    """Made-up forecasts and observations at two places."""
    start = datetime(2024, 5, 1)

    def at(hours, minutes=0):
        return start + timedelta(hours=hours, minutes=minutes)

    forecast = spark.createDataFrame(
        [((1.0, 2.0), start, at(3), 10.0), ((1.0, 2.0), start, at(24), 20.0), ((1.0, 2.0), start, at(30), None),
         ((1.0, 2.0), at(4), at(3), 99.0), ((5.0, 2.0), start, at(3), 7.0), ((1.0, 2.0), start, at(48), 5.0)],
        "place struct<lat: double, lon: double>, fetched_at timestamp, measured timestamp_ntz, temp_c double",
    )
    current = spark.createDataFrame(
        [((1.0, 2.0), 4, at(4, 30), 12.0), ((1.0, 2.0), 3, at(1, 30), 11.0), ((1.0, 2.0), 2, at(1, 30), 13.0),
         ((1.0, 2.0), 5, at(3), None), ((1.0, 2.0), 6, at(24, 10), 18.0), ((1.0, 2.0), 7, at(46, 29), 1.0)],
        "place struct<lat: double, lon: double>, request_id long, date timestamp_ntz, temp_c double",
    )
    return forecast, current


def test_forecast_errors_use_the_nearest_observation(weather_rows):
    got = {r.days_ahead: r for r in wp.temperature_errors(*weather_rows).collect()}
    # Both observations 90 minutes away tie with the later one; the earlier time and smaller id win.
    assert {d: (r.forecasts, r.bias_c, r.mean_abs_error_c, r.rmse_c) for d, r in got.items()} == {
        0: (1, -3.0, 3.0, 3.0),
        1: (1, 2.0, 2.0, 2.0),
    }


def test_forecast_accuracy_counts_compared_forecasts(spark, sf001):
    rows = wp.forecast_accuracy(spark, sf001).collect()
    assert rows and all(r.rmse_c >= r.mean_abs_error_c >= abs(r.bias_c) - 1e-9 for r in rows)


def test_company_facts_hold_every_exported_dataset(spark, sf001):
    facts = fi.company_facts(spark, sf001).collect()
    keys = [(r.ticker, r.dataset, r.record, r.field) for r in facts]
    assert len(set(keys)) == len(keys)
    ok = {(r.ticker, r.dataset) for r in fi.financials_export(spark, sf001).where("status = 'ok'").collect()}
    assert {(r.ticker, r.dataset) for r in facts} == ok
    grids = fi.json_export(spark, sf001).collect()
    assert {(r.ticker, r.dataset, r.period, r.item, r.value) for r in grids} == {
        tuple(r) for r in facts if r.dataset.startswith("fin_")
    }
    comps = {(r.ticker, r.record, r.field): r.value for r in facts if r.dataset == "comps"}
    assert {f for _, _, f in comps} == {"Percentage Change", "Market Capitalization"}
    assert all(r.record == r.ticker.upper() for r in facts if r.dataset == "key_data")


def test_wide_tables_hold_the_values_of_the_long_ones(spark, sf001):
    wide = fi.statement_wide(spark, sf001)
    assert wide.columns[:3] == ["Company", "dataset", "period"]
    cells = {
        (r.Company, r.dataset, r.period, item): r[item]
        for r in wide.collect() for item in wide.columns[3:] if r[item] is not None
    }
    facts = fi.company_facts(spark, sf001).collect()
    long = {(r.ticker.upper(), r.dataset, r.record, r.field): r.value for r in facts if r.dataset.startswith("fin_") and r.value is not None}
    assert long and all(cells[k] == v for k, v in long.items())
    keys = {(r.Company, label): r[label] for r in fi.key_data_wide(spark, sf001).collect() for label in r.asDict() if label != "Company"}
    assert all(keys[r.record, r.field] == r.value for r in facts if r.dataset == "key_data")


def test_stored_conditions_belong_to_stored_observations(spark, sf001, scratch):
    stored = wp.load_weather(spark.read.parquet(f"{sf001}/weather_replies.parquet"), scratch)
    for parent, key in (("forecast", ["request_id", "pos"]), ("current", ["request_id"])):
        children = stored[f"{parent}_conditions"].select(*key).distinct()
        assert stored[parent].count() > 0
        assert children.join(stored[parent], key, "left_anti").count() == 0
        assert stored[parent].join(children, key, "left_anti").count() == 0
    assert "mm_1h" in stored["forecast"].schema["rain"].dataType.names


def test_price_rejects_are_kept_once(spark, sf001, scratch):
    replies = spark.read.parquet(f"{sf001}/market_replies.parquet")
    for _ in range(2):
        mk.load_prices(replies, f"{scratch}/prices")
    rejects = spark.read.parquet(f"{scratch}/prices_rejects")
    bad = mk.quarantine_failures(spark, sf001).where("function = 'TIME_SERIES_DAILY' and not good")
    assert sorted(map(tuple, rejects.collect())) == sorted(map(tuple, bad.select("request_id", "reason").collect()))
