"""Air-quality job checked against reference SQL, a Python crawl, and load properties."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, duck, rows_of
from wirelake.plans import air as a
from wirelake.plans.sql import reference_sql
from wirelake.streaming import jobs as sj


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def test_catalog_scan(spark, data):
    assert_same(a.air_catalog_scan(spark, data), duck(data), reference_sql("air_catalog_entries"))


def test_readings_scan(spark, data):
    assert_same(a.air_quality_scan(spark, data), duck(data), reference_sql("air_readings"))


def test_crawl_matches_python_walk(spark, data):
    entries = a.air_catalog_scan(spark, data).collect()
    countries = {e.country for e in entries if e.level == "country"}
    states = {(e.country, e.state) for e in entries if e.level == "state" and e.country in countries}
    cities = {(e.country, e.state, e.city) for e in entries if e.level == "city" and (e.country, e.state) in states}
    got = {(r.country, r.state, r.city) for r in a.air_catalog_crawl(spark, data).collect()}
    assert got == cities


def test_records_and_flat(spark, sf001):
    scan = {(r.request_id, r.rec_pos): r for r in a.air_quality_scan(spark, sf001).collect()}
    for r in a.air_quality_records(spark, sf001).collect():
        s = scan[(r.request_id, r.rec_pos)]
        coords = s.coordinates or []
        assert r.sys.coord.lat == (coords[0] if coords else None)
        assert r.sys.coord.lon == (coords[-1] if coords else None)
        if r.weather is not None:
            assert r.weather.icon == f"https://airvisual.com/images/{s.ic}.png" or s.ic is None
            assert r.weather.temp_c == s.tp
        if r.pollution is not None and s.pollution_ts and not s.pollution_ts.isdigit():
            assert r.pollution.pollution_ts.strftime("%Y-%m-%dT%H:%M:%S") == s.pollution_ts[:19]
    flat = a.air_quality_flat(spark, sf001)
    assert flat.count() == len(scan)


def test_epoch_and_iso_times(spark):
    from wirelake.functions.times import loose_instant_ntz

    df = spark.createDataFrame([("2024-01-03T06:00:00.000Z",), ("2024-01-03T06:31:00Z",), ("1706248200",), (None,)], "t string")
    got = [r.x for r in df.select(loose_instant_ntz(F.col("t")).alias("x")).collect()]
    assert [str(x) if x else None for x in got] == [
        "2024-01-03 06:00:00",
        "2024-01-03 06:31:00",
        "2024-01-26 05:50:00",
        None,
    ]


def test_load_holds_every_reading_once(spark, sf001):
    loaded = a.air_quality_load(spark, sf001)
    flat = a.air_quality_flat(spark, sf001)
    assert rows_of(loaded) == rows_of(flat)


def test_warehouse_append_twice(spark, sf001):
    out = a.warehouse_append(spark, sf001)
    recs = a.air_quality_records(spark, sf001)
    assert out.count() == 2 * recs.count()
    assert out.groupBy("request_id", "rec_pos").count().where("count <> 2").count() == 0


def test_decode_keeps_every_row(spark, sf001):
    out = a.decode_codes(spark, sf001)
    assert out.count() == a.air_quality_scan(spark, sf001).count()
    assert out.where(F.col("mainus").isNotNull() & F.col("pollutant_label").isNull()).count() == 0


def test_stream_with_restarts_equals_batch(spark, sf001, scratch):
    replies = spark.read.parquet(f"{sf001}/air_replies.parquet")
    landing = f"{scratch}/landing"
    parts = replies.randomSplit([1.0, 1.0, 1.0], seed=7)
    root = f"{scratch}/stream"

    def run():
        stream = sj.landed_stream(spark, landing, schema=replies.schema, recursive=True, files_per_batch=1)
        sj.air_stream(stream, root).awaitTermination()

    # Land one part, stop; then land the others plus a repeat of the first part and restart.
    parts[2].coalesce(1).write.parquet(f"{landing}/p2")
    run()
    parts[0].coalesce(1).write.parquet(f"{landing}/p0")
    parts[1].coalesce(1).write.parquet(f"{landing}/p1")
    parts[2].coalesce(1).write.parquet(f"{landing}/p2again")
    run()
    got = spark.read.parquet(f"{root}/readings").select(*a.FLAT_COLUMNS)
    assert rows_of(got) == rows_of(a.air_quality_flat(spark, sf001))


@pytest.mark.parametrize(
    "query, sql, parts",
    [
        (a.air_quality_flat, "air_flat", {"readings": "air_readings"}),
        (a.decode_codes, "air_decode_codes", {"readings": "air_readings"}),
        (a.air_catalog_crawl, "air_catalog_crawl", {"entries": "air_catalog_entries"}),
    ],
)
def test_matches_reference_sql(spark, data, query, sql, parts):
    assert_same(query(spark, data), duck(data), reference_sql(sql, **parts))
