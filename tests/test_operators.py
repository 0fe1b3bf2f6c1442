"""Operators on small hand-built rows, each compared with a brute-force Python version."""

from __future__ import annotations

import os
import pathlib
import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from wirelake.operators.conform import conform
from wirelake.operators.keyed import first_per_key, last_per_key, unique_insert
from wirelake.operators.lookup import decode
from wirelake.operators.watermark import admit_in_reply_order, prior_maxima
from wirelake.sinks.store import KeyedTable


def _rows(n=300, seed=3):
    rnd = random.Random(seed)
    base = datetime(2024, 1, 1)
    out = []
    for i in range(n):
        # A third of all rows share one key; some keys are null.
        key = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rnd.randint(0, 40)}")
        out.append((key, base + timedelta(hours=rnd.randint(0, 200)), i, rnd.random()))
    return out


SCHEMA = "k string, at timestamp, id int, v double"
SCHEMA_COLS = ["k", "at", "id", "v"]


def test_last_and_first_per_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows + rows[:20], SCHEMA)  # exact copies of some rows included
    order = ["at", "id"]
    last, first = {}, {}
    nulls = set()
    for k, at, i, v in sorted(rows, key=lambda r: (r[1], r[2])):
        if k is None:
            nulls.add((at, i, v))
        else:
            last[k] = (at, i, v)
            first.setdefault(k, (at, i, v))
    got = last_per_key(df, "k", order).collect()
    assert {r.k: (r.at, r.id, r.v) for r in got if r.k is not None} == last
    assert {(r.at, r.id, r.v) for r in got if r.k is None} == nulls
    assert len([r for r in got if r.k is None]) == len(nulls)
    got_first = first_per_key(df, "k", order).collect()
    assert {r.k: (r.at, r.id, r.v) for r in got_first if r.k is not None} == first


def _sorted(df):
    return sorted(map(tuple, df.select(*SCHEMA_COLS).collect()), key=repr)


def test_keyed_table_is_the_same_for_any_split_and_order(spark, scratch):
    rows = _rows(400, seed=11)
    order = ["at", "id"]
    expected = _sorted(last_per_key(spark.createDataFrame(rows, SCHEMA), "k", order))
    # Batches overlap in keys (the hot key is in every one), arrive out of order, and the
    # last one replays an earlier batch with extra copies of its rows.
    table = KeyedTable(spark, f"{scratch}/table", "k", order)
    assert table.read() is None
    for i, batch in enumerate([rows[200:], rows[:120], rows[120:200], rows[:120] + rows[:30]]):
        table.upsert(spark.createDataFrame(batch, SCHEMA))
        if i == 1:
            table.compact()
    assert _sorted(table.read()) == expected
    table.compact()
    assert _sorted(table.read()) == expected


def test_keyed_table_takes_an_empty_batch_and_skips_unfinished_folders(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/table", "k", ["at", "id"])
    assert table.upsert(spark.createDataFrame([], SCHEMA)).count() == 0
    table.upsert(spark.createDataFrame([("a", datetime(2024, 1, 1), 1, 1.0)], SCHEMA))
    # A run that died while it wrote leaves a folder without the marker of completion.
    os.makedirs(f"{scratch}/table/batch=000003")
    table.upsert(spark.createDataFrame([("a", datetime(2024, 1, 2), 2, None)], SCHEMA))
    assert _sorted(table.read()) == [("a", datetime(2024, 1, 2), 2, None)]


def test_a_small_load_writes_little(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/table", "id", ["at"])
    table.upsert(spark.createDataFrame(_rows(20_000), SCHEMA))
    table.upsert(spark.createDataFrame(_rows(3), SCHEMA))

    def size(folder):
        return sum(f.stat().st_size for f in pathlib.Path(folder).glob("*.parquet"))

    assert size(f"{scratch}/table/batch=000002") * 20 < size(f"{scratch}/table/batch=000001")
    assert table.read().count() == 20_000


def test_unique_insert_stored_rows_win(spark):
    stored = spark.createDataFrame([("a", datetime(2024, 1, 1), 0, 1.0), (None, datetime(2024, 1, 1), 1, 2.0)], SCHEMA)
    batch = spark.createDataFrame(
        [("a", datetime(2024, 1, 2), 5, 9.0), ("b", datetime(2024, 1, 3), 7, 3.0), ("b", datetime(2024, 1, 2), 8, 4.0),
         (None, datetime(2024, 1, 2), 9, 5.0)],
        SCHEMA,
    )
    got = {(r.k, r.id) for r in unique_insert(stored, batch, "k", ["at", "id"]).collect()}
    assert got == {("b", 8)}
    empty = spark.createDataFrame([], SCHEMA)
    assert unique_insert(stored, empty, "k", ["at", "id"]).count() == 0


def test_prior_maxima_two_levels(spark):
    rnd = random.Random(11)
    replies = []
    for i in range(400):
        series = "hot" if i % 2 == 0 else f"s{i % 7}"
        at = datetime(2024, 1, 1) + timedelta(minutes=rnd.randint(0, 60 * 24 * 6))
        replies.append((series, i, at, date(2024, 1, 1) + timedelta(days=rnd.randint(0, 60))))
    df = spark.createDataFrame(replies, "s string, rid int, at timestamp, _reply_max date")
    got = {r.rid: r._prior for r in prior_maxima(df, ["s"], ["at", "rid"], F.to_date("at")).collect()}
    for s, rid, at, mx in replies:
        earlier = [m for s2, r2, a2, m in replies if s2 == s and (a2, r2) < (at, rid)]
        assert got[rid] == (max(earlier) if earlier else None)


def test_admit_in_reply_order_with_stored_marks(spark):
    rows = spark.createDataFrame(
        [
            ("t", 1, datetime(2024, 1, 1), date(2024, 1, 1)),
            ("t", 1, datetime(2024, 1, 1), date(2024, 1, 3)),
            ("t", 2, datetime(2024, 1, 2), date(2024, 1, 2)),
            ("t", 2, datetime(2024, 1, 2), date(2024, 1, 4)),
            ("u", 3, datetime(2024, 1, 2), date(2024, 1, 1)),
        ],
        "ticker string, request_id int, fetched_at timestamp, date date",
    )
    got = {(r.ticker, r.date) for r in admit_in_reply_order(rows, ["ticker"], ["fetched_at", "request_id"]).collect()}
    assert got == {("t", date(2024, 1, 1)), ("t", date(2024, 1, 3)), ("t", date(2024, 1, 4)), ("u", date(2024, 1, 1))}
    stored = spark.createDataFrame([("u", date(2024, 1, 5))], "ticker string, date date")
    got = {(r.ticker, r.date) for r in admit_in_reply_order(rows, ["ticker"], ["fetched_at", "request_id"], stored=stored).collect()}
    assert ("u", date(2024, 1, 1)) not in got


def test_conform_renames_nested_fields(spark):
    df = spark.createDataFrame(
        [(1, (1.0, None), [(2.0, 3.0)], date(2024, 1, 1)), (2, None, [], None)],
        "id int, rain struct<`1h_mm`: double, `3h_mm`: double>, hist array<struct<`1h_mm`: double, x: double>>, d date",
    )
    good, bad = conform(df, ["d"])
    assert [f.name for f in good.schema["rain"].dataType.fields] == ["mm_1h", "mm_3h"]
    assert [f.name for f in good.schema["hist"].dataType.elementType.fields] == ["mm_1h", "x"]
    assert [r.id for r in good.collect()] == [1] and [(r.id, r.reason) for r in bad.collect()] == [(2, "missing_d")]


def test_decode_keeps_rows_and_ignores_repeated_codes(spark):
    codes = spark.createDataFrame(
        [("pollutant", "p1", "PM10"), ("pollutant", "p1", "PM10"), ("icon", "01d", "clear")], "domain string, code string, label string"
    )
    df = spark.createDataFrame([(1, "p1"), (2, "P1"), (3, None)], "id int, c string")
    got = {r.id: r.lbl for r in decode(df, codes, "pollutant", "c", "lbl").collect()}
    assert got == {1: "PM10", 2: None, 3: None}
