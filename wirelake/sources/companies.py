"""Watchlist and company pages: symbols to follow, page requests, scraped page contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.functions.html import Step, extract, first_match, lines
from wirelake.sources.replies import spread

BASE_URL = "https://www.tickerdesk.test/investing/stock/"

# Dataset -> (page dataset that holds it, path after the ticker's base URL).
DATASETS = {
    "fin_is": ("fin_is", "/financials"),
    "fin_is_qt": ("fin_is_qt", "/financials/quarter"),
    "fin_bs": ("fin_bs", "/financials/balance-sheet"),
    "fin_bs_qt": ("fin_bs_qt", "/financials/balance-sheet/quarter"),
    "fin_cf": ("fin_cf", "/financials/cash-flow"),
    "fin_cf_qt": ("fin_cf_qt", "/financials/cash-flow/quarter"),
    "comps": ("overview", ""),
    "key_data": ("overview", ""),
}

# Trend columns of statement tables, which hold a direction rather than a value.
TREND_PERIODS = ["5-year trend", "5- qtr trend"]

KEY_VALUE_CHAINS = {
    "items": [Step("li", "class", "token", "kv__item")],
    "labels": [Step("li", "class", "token", "kv__item"), Step("small", "class", "token", "label", first=True)],
    "values": [Step("li", "class", "token", "kv__item"), Step("span", "class", "token", "primary", first=True)],
}
COMPETITOR_ROWS = [
    Step("div", "class", "token", "Competitors", first=True),
    Step("table", first=True),
    Step("tbody"),
    Step("tr"),
]
STATEMENT_CHAINS = {
    "heads": [Step("div", "class", "token", "financials"), Step("table"), Step("thead", first=True), Step("tr", first=True)],
    "rows": [Step("div", "class", "token", "financials"), Step("table"), Step("tbody"), Step("tr")],
}


def read_watchlist_csv(spark: SparkSession, path: str) -> DataFrame:
    """A watchlist CSV with a header (``Symbol``, ``Charting Symbol``) as ``symbol, charting_symbol``."""
    raw = spark.read.option("header", "true").schema("Symbol STRING, `Charting Symbol` STRING").csv(path)
    return raw.select(F.col("Symbol").alias("symbol"), F.col("Charting Symbol").alias("charting_symbol"))


def stock_symbols(watchlist: DataFrame) -> DataFrame:
    """Symbols whose charting symbol contains ``STOCK`` (case-sensitive); repeats stay."""
    return watchlist.where(F.col("charting_symbol").contains("STOCK")).select("symbol")


def company_requests(symbols: DataFrame) -> DataFrame:
    """Each distinct symbol expanded to its eight datasets and the URL of the page holding each."""
    datasets = F.array(
        *[
            F.struct(F.lit(name).alias("dataset"), F.lit(page).alias("page_dataset"), F.lit(path).alias("path"))
            for name, (page, path) in DATASETS.items()
        ]
    )
    base = F.concat(F.lit(BASE_URL), F.lower("symbol"))
    return symbols.select("symbol").distinct().select(
        F.col("symbol").alias("ticker"), base.alias("base"), F.inline(datasets)
    ).select("ticker", "dataset", "page_dataset", F.concat("base", "path").alias("url"))


def usable_pages(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


ALL_CHAINS = {**STATEMENT_CHAINS, **KEY_VALUE_CHAINS, "competitors": COMPETITOR_ROWS}


def extract_pages(pages: DataFrame, chains: dict | None = None) -> DataFrame:
    """Usable company pages with selector chains extracted in one parse (column ``x``).

    By default every chain of every dataset is extracted, so the result can be materialised
    once and reused by all datasets.
    """
    chains = chains or ALL_CHAINS
    usable = spread(usable_pages(pages).select("page_id", "ticker", "dataset", "fetched_at", "html"))
    return usable.select("page_id", "ticker", "dataset", "fetched_at", extract(F.col("html"), chains).alias("x"))


def _extracted(pages: DataFrame, chains: dict) -> DataFrame:
    if "x" in pages.columns:
        return pages
    return extract_pages(pages, {k: ALL_CHAINS[k] for k in chains})


def key_values(pages: DataFrame) -> DataFrame:
    """Label/value pairs of every key-data list item of overview pages, in document order.

    ``pages`` is a page table or the output of :func:`extract_pages`.
    """
    x = _extracted(pages.where(F.col("dataset") == "overview"), KEY_VALUE_CHAINS)

    def item(it: Column) -> Column:
        pos = it["path"][0]
        return F.struct(
            pos.alias("pos"),
            first_match(F.col("x.labels"), 0, pos)["text"].alias("label"),
            first_match(F.col("x.values"), 0, pos)["text"].alias("value"),
        )

    return x.select("page_id", "ticker", "fetched_at", F.inline(F.transform("x.items", item))).select(
        "page_id", "ticker", "fetched_at", F.col("pos").cast("int").alias("pos"), "label", "value"
    )


def competitor_rows(pages: DataFrame) -> DataFrame:
    """Body rows of the competitors table with their text lines; ``accepted`` when exactly three."""
    x = _extracted(pages.where(F.col("dataset") == "overview"), {"competitors": COMPETITOR_ROWS})
    rows = x.select("page_id", "ticker", "fetched_at", F.inline("x.competitors")).select(
        "page_id", "ticker", "fetched_at", F.element_at("path", -1).cast("int").alias("pos"), lines(F.col("text")).alias("l")
    )
    return rows.withColumn("accepted", F.size("l") == 3)


def competitors(pages: DataFrame) -> DataFrame:
    """Accepted competitor rows: name, change and market cap, as text."""
    rows = competitor_rows(pages).where("accepted")
    return rows.select(
        "page_id", "ticker", "fetched_at", "pos",
        F.col("l")[0].alias("name"), F.col("l")[1].alias("chg"), F.col("l")[2].alias("market_cap"),
    )


def statement_rows(pages: DataFrame) -> DataFrame:
    """Statement table rows with their table's periods, rejected rows flagged.

    A header's lines are the item label, a skipped line and the periods; a row's lines are
    the item, a skipped line and the values. Rows whose value count differs from the period
    count are rejected (``accepted`` false). Each row finds its table's header inside the
    page's own record, so no join is needed.
    """
    x = _extracted(pages.where(F.col("dataset").startswith("fin_")), STATEMENT_CHAINS)

    def row(r: Column) -> Column:
        head = first_match(F.col("x.heads"), 1, r["path"][1])
        return F.struct(
            r["path"][3].alias("pos"),
            lines(r["text"]).alias("l"),
            F.slice(lines(head["text"]), F.lit(3), F.size(lines(head["text"]))).alias("periods"),
        )

    rows = x.select("page_id", "ticker", "dataset", "fetched_at", F.inline(F.transform("x.rows", row)))
    values = F.slice("l", F.lit(3), F.size("l"))
    return rows.select(
        "page_id",
        "ticker",
        "dataset",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.get("l", F.lit(0)).alias("item"),
        "periods",
        values.alias("values"),
        (F.col("periods").isNotNull() & (F.size(values) == F.size("periods"))).alias("accepted"),
    )


def statement_long(rows: DataFrame) -> DataFrame:
    """Accepted rows exploded to one row per period, trend column dropped."""
    cells = rows.where("accepted").select(
        "page_id", "ticker", "dataset", "fetched_at", "pos", "item",
        F.inline(F.arrays_zip(F.col("periods").alias("period"), F.col("values").alias("value"))),
    )
    return cells.where(~F.col("period").isin(*TREND_PERIODS))
