"""Company financials checked against a regular-expression reading of the pages, and the
export round trip."""

from __future__ import annotations

import glob
import html as htmllib
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from wirelake.plans import financials as fn


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def _text(fragment):
    return htmllib.unescape(re.sub(r"<[^>]+>", "", fragment))


def _lines(fragment):
    return [x for x in _text(fragment).split("\n") if x != ""]


def _statement_cells(spark, data):
    cells = {}
    for p in spark.read.parquet(f"{data}/company_pages.parquet").collect():
        if not p.dataset.startswith("fin_") or p.status != 200 or p.html is None:
            continue
        pos = 0
        for table in re.findall(r'<div class="[^"]*\bfinancials\b[^"]*">\s*<table[^>]*>(.*?)</table>', p.html, flags=re.S):
            head = re.search(r"<thead>(.*?)</thead>", table, flags=re.S)
            periods = _lines(head.group(1))[2:] if head else []
            body = re.search(r"<tbody>(.*?)</tbody>", table, flags=re.S)
            for row in re.findall(r"<tr[^>]*>(.*?)</tr>", body.group(1) if body else "", flags=re.S):
                ls = _lines(row)
                values = ls[2:]
                if len(values) == len(periods):
                    for period, value in zip(periods, values):
                        if period not in ("5-year trend", "5- qtr trend"):
                            cells[(p.page_id, pos, period)] = (ls[0], value)
                pos += 1
    return cells


def test_statement_long_matches_regex_reading(spark, data):
    want = _statement_cells(spark, data)
    got = {(r.page_id, r.pos, r.period): (r.item, r.value) for r in fn.statement_long(spark, data).collect()}
    assert got == want


def test_last_value_and_grid(spark, data):
    cells = _statement_cells(spark, data)
    last = {}
    for (page, pos, period), (item, value) in sorted(cells.items()):
        last[(page, item, period)] = value
    got = {(r.page_id, r.item, r.period): r.value for r in fn.last_value_per_key(spark, data).collect()}
    assert got == last
    grid = {(r.page_id, r.item, r.period): r.value for r in fn.statement_grid(spark, data).collect()}
    pages = {p for p, _, _ in last}
    for page in pages:
        items = {i for p, i, _ in last if p == page}
        periods = {q for p, _, q in last if p == page}
        for i in items:
            for q in periods:
                assert grid[(page, i, q)] == last.get((page, i, q))
    assert len(grid) == sum(
        len({i for p, i, _ in last if p == page}) * len({q for p, _, q in last if p == page}) for page in pages
    )


def test_key_values_and_competitors(spark, data):
    pages = [
        p for p in spark.read.parquet(f"{data}/company_pages.parquet").collect()
        if p.dataset == "overview" and p.status == 200 and p.html is not None
    ]
    want_kv, want_rows = {}, {}
    for p in pages:
        for pos, li in enumerate(re.findall(r'<li class="kv__item">(.*?)</li>', p.html, flags=re.S)):
            label = re.search(r'<small class="label">(.*?)</small>', li, flags=re.S)
            value = re.search(r'<span class="primary ?">(.*?)</span>', li, flags=re.S)
            want_kv[(p.page_id, pos)] = (label and _text(label.group(1)), value and _text(value.group(1)))
        comp = re.search(r'Competitors">\s*<table[^>]*>.*?<tbody>(.*?)</tbody>', p.html, flags=re.S)
        for pos, row in enumerate(re.findall(r"<tr[^>]*>(.*?)</tr>", comp.group(1) if comp else "", flags=re.S)):
            ls = _lines(row)
            if len(ls) == 3:
                want_rows[(p.page_id, pos)] = tuple(ls)
    got_kv = {(r.page_id, r.pos): (r.label, r.value) for r in fn.page_key_values(spark, data).collect()}
    got_rows = {(r.page_id, r.pos): (r.name, r.chg, r.market_cap) for r in fn.page_table_rows(spark, data).collect()}
    assert got_kv == want_kv
    assert got_rows == want_rows


def test_requests(spark, sf001):
    req = fn.company_requests(spark, sf001).collect()
    symbols = {r.symbol for r in fn.watchlist_scan(spark, sf001).collect()}
    assert len(req) == 8 * len(symbols)
    urls = {(r.ticker, r.dataset): r.url for r in req}
    for s in symbols:
        base = "https://www.tickerdesk.test/investing/stock/" + s.lower()
        assert urls[(s, "fin_bs_qt")] == base + "/financials/balance-sheet/quarter"
        assert urls[(s, "comps")] == urls[(s, "key_data")] == base


def test_watchlist_filter_is_case_sensitive(spark, sf001):
    wl = spark.read.parquet(f"{sf001}/watchlist.parquet")
    got = fn.watchlist_scan(spark, sf001)
    assert got.count() == wl.where(F.col("charting_symbol").contains("STOCK")).count()


def test_export_then_import_round_trip(spark, sf001):
    exported = fn.json_export(spark, sf001)
    status = fn.financials_export(spark, sf001)
    ok = {(r.ticker, r.dataset) for r in status.where("status = 'ok'").collect()}
    assert {(r.ticker, r.dataset) for r in exported.select("ticker", "dataset").distinct().collect()} == {
        k for k in ok if k[1].startswith("fin_")
    }
    assert status.where("status = 'rejected' and reason is null").count() == 0
    assert status.count() == fn.company_requests(spark, sf001).count()


def test_reexport_replaces_partitions(spark, sf001, scratch):
    from wirelake.sources import companies as c

    watchlist = spark.read.parquet(f"{sf001}/watchlist.parquet")
    pages = spark.read.parquet(f"{sf001}/company_pages.parquet")
    requests = c.company_requests(c.stock_symbols(watchlist)).where(F.col("dataset").startswith("fin_"))
    fn.export_json(requests, pages, scratch)
    first = rows_of(fn.read_statement_export(spark, f"{scratch}/statements"))
    fn.export_json(requests, pages, scratch)
    assert rows_of(fn.read_statement_export(spark, f"{scratch}/statements")) == first


def test_many_small_files_are_written_by_several_tasks(spark, scratch):
    # Made up: one overview page per company, with one line of key data.
    html = '<ul><li class="kv__item"><small class="label">Open</small><span class="primary">1</span></li></ul>'
    pages = spark.range(200).selectExpr("id AS page_id", "concat('T', id) AS ticker", "'overview' AS dataset", "id AS fetched_at", "200 AS status")
    requests = pages.selectExpr("ticker", "'key_data' AS dataset", "'overview' AS page_dataset")
    status = fn.export_json(requests, pages.withColumn("html", F.lit(html)), f"{scratch}/export")
    assert status.where("status = 'ok'").count() == 200
    files = glob.glob(f"{scratch}/export/key_data/dataset=key_data/ticker=*/part-*.json")
    assert len(files) == 200
    assert len({re.search(r"part-(\d+)", f)[1] for f in files}) > 3


def test_tasks_follow_the_number_of_files(spark, scratch):
    # Made up: 200 companies with one line of key data, eight of which have a competitor.
    line = '<ul><li class="kv__item"><small class="label">Open</small><span class="primary">1</span></li></ul>'
    rival = '<div class="Competitors"><table><tbody><tr>\nRival\n2%\n$3B\n</tr></tbody></table></div>'
    pages = spark.range(200).selectExpr("id AS page_id", "concat('T', id) AS ticker", "'overview' AS dataset", "id AS fetched_at", "200 AS status")
    pages = pages.withColumn("html", F.when(F.col("page_id") < 8, line + rival).otherwise(line))
    requests = pages.selectExpr("ticker", "explode(array('key_data', 'comps')) AS dataset", "'overview' AS page_dataset")
    fn.export_json(requests, pages, scratch)
    files = glob.glob(f"{scratch}/comps/dataset=comps/ticker=*/part-*.json")
    assert len(files) == 8
    assert len({re.search(r"part-(\d+)", f)[1] for f in files}) == 1
    assert fn.read_records(spark, f"{scratch}/key_data", fn.KEY_DATA_SCHEMA).rdd.getNumPartitions() == 5
    assert fn.read_facts(spark, scratch).count() == 200 + 2 * 8


def _statement_pages(spark):
    """Made-up statement pages, the first of them landed twice and with an item that comes twice."""
    page = (
        '<div class="financials"><table><thead><tr>\nItem\n\nAll\n\n2023\n2024\n</tr></thead><tbody>'
        "<tr>\nSales\n\nAll\n\n1\n2\n</tr><tr>\nCosts\n\nAll\n\n3\n4\n</tr><tr>\n{}\n\nAll\n\n5\n6\n</tr></tbody></table></div>"
    )
    rows = [(1, "A", page.format("Sales")), (1, "A", page.format("Sales")), (2, "B", page.format("Tax")), (3, "C", "<p>wait</p>"), (4, "D", None)]
    pages = spark.createDataFrame(rows, "page_id long, ticker string, html string")
    return pages.selectExpr("page_id", "ticker", "'fin_is' AS dataset", "page_id AS fetched_at", "200 AS status", "html")


def test_grid_takes_one_shuffle_and_counts_a_repeated_page_once(spark):
    grids = fn.statement_grid_for(fn.materialize(fn.c.extract_pages(_statement_pages(spark))))
    assert grids._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = sorted((r.page_id, r.ticker, r.item, r.period, r.value) for r in grids.collect())
    assert got == [
        (1, "A", "Costs", "2023", "3"), (1, "A", "Costs", "2024", "4"), (1, "A", "Sales", "2023", "5"), (1, "A", "Sales", "2024", "6"),
        (2, "B", "Costs", "2023", "3"), (2, "B", "Costs", "2024", "4"), (2, "B", "Sales", "2023", "1"), (2, "B", "Sales", "2024", "2"),
        (2, "B", "Tax", "2023", "5"), (2, "B", "Tax", "2024", "6"),
    ]


def test_export_builds_grids_once(spark, scratch, monkeypatch):
    built, grid = [], fn.grid
    monkeypatch.setattr(fn, "grid", lambda cells: built.append(cells) or grid(cells))
    pages = _statement_pages(spark)
    requests = pages.select("ticker", "dataset", F.col("dataset").alias("page_dataset")).distinct()
    status = {r.ticker: (r.records, r.status, r.reason) for r in fn.export_json(requests, pages, scratch).collect()}
    assert status == {"A": (2, "ok", None), "B": (2, "ok", None), "C": (0, "rejected", "no_data"), "D": (0, "rejected", "no_data")}
    assert len(built) == 1
    assert fn.read_statement_export(spark, f"{scratch}/statements").count() == 10
    assert len(glob.glob(f"{scratch}/statements/dataset=*/ticker=*/part-*.json")) == 2


def test_watchlist_and_requests_match_reference_sql(spark, data):
    from tests.helpers import assert_same, duck
    from wirelake.plans.sql import reference_sql

    con = duck(data)
    assert_same(fn.watchlist_scan(spark, data), con, reference_sql("watchlist_stocks"))
    assert_same(fn.company_requests(spark, data), con, reference_sql("company_requests"))
