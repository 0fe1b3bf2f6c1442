"""Company financials job: watchlist -> eight datasets per stock -> JSON record exports.

Statement pages are unpivoted to (item, period, value) cells, repeated cells keep their last
value, and each page is completed to a full item-by-period grid. Overview pages give the
key-data pairs and the competitors table. Each (ticker, dataset) succeeds or fails alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.session import prepare, run_dir
from wirelake.sinks.store import append_parquet, materialize
from wirelake.sources import companies as c
from wirelake.sources.replies import read_table

WATCHLIST = "watchlist"
PAGES = "company_pages"

#: JSON files that one task writes or reads. They are small, so creating them takes most of the time, not their bytes.
FILES_PER_TASK = 50

EXPORT_SCHEMA = "item STRING, period STRING, value STRING, dataset STRING, ticker STRING"
COMPETITOR_SCHEMA = "pos INT, name STRING, chg STRING, market_cap STRING, dataset STRING, ticker STRING"
KEY_DATA_SCHEMA = "pos INT, label STRING, value STRING, dataset STRING, ticker STRING"


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, data_dir, WATCHLIST), read_table(spark, data_dir, PAGES)


def last_values(cells: DataFrame) -> DataFrame:
    """One cell per (page, item, period): the value of the last row on the page."""
    return (
        cells.groupBy("page_id", "item", "period")
        .agg(F.max_by(F.struct("ticker", "dataset", "value"), F.col("pos")).alias("c"))
        .select("page_id", "c.ticker", "c.dataset", "item", "period", "c.value")
    )


def grid(cells: DataFrame) -> DataFrame:
    """Each page completed to all its items by all its periods; missing cells are null.

    A page's items, periods and cells are gathered per page (one page is small), and the
    grid is generated inside that row, so no join fans out.
    """
    per_page = cells.groupBy("page_id").agg(
        F.first("ticker").alias("ticker"),
        F.first("dataset").alias("dataset"),
        F.array_sort(F.collect_set("item")).alias("items"),
        F.array_sort(F.collect_set("period")).alias("periods"),
        F.map_from_entries(F.collect_list(F.struct(F.struct("item", "period"), "value"))).alias("cells"),
    )
    full = F.flatten(
        F.transform(
            "items",
            lambda i: F.transform(
                "periods",
                lambda p: F.struct(
                    i.alias("item"), p.alias("period"), F.try_element_at("cells", F.struct(i.alias("item"), p.alias("period"))).alias("value")
                ),
            ),
        )
    )
    return per_page.select("page_id", "ticker", "dataset", F.inline(full))


def chosen_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Each request with the latest fetch of its page (ties: larger page id), or null."""
    latest = pages.groupBy("ticker", "dataset").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    return requests.join(
        latest.withColumnRenamed("dataset", "page_dataset"), ["ticker", "page_dataset"], "left"
    )


def statement_grid_for(pages: DataFrame) -> DataFrame:
    """The full grid of each statement page.

    Rows are brought together by page before they are unpivoted, so one shuffle of the few wide rows
    serves both the last values and the grid.
    """
    return grid(last_values(c.statement_long(c.statement_rows(pages).repartition("page_id"))))


def export_status(chosen: DataFrame, extracted: DataFrame, grids: DataFrame) -> DataFrame:
    """Per request: number of records its dataset yields, and ok/rejected with a reason.

    ``chosen`` is :func:`chosen_pages`; ``extracted`` the chosen pages' extraction and ``grids`` their
    statement grids.
    """
    periods = grids.groupBy("page_id").agg(F.countDistinct("period").alias("n_stmt"))
    comps = c.competitors(extracted).groupBy("page_id").agg(F.count("*").alias("n_comps"))
    keys = c.key_values(extracted).groupBy("page_id").agg(F.lit(1).cast("bigint").alias("n_keys"))
    joined = chosen.join(periods, "page_id", "left").join(comps, "page_id", "left").join(keys, "page_id", "left")
    records = (
        F.when(F.col("dataset") == "comps", F.coalesce("n_comps", F.lit(0)))
        .when(F.col("dataset") == "key_data", F.coalesce("n_keys", F.lit(0)))
        .otherwise(F.coalesce("n_stmt", F.lit(0)))
        .cast("bigint")
    )
    out = joined.withColumn("records", records)
    status = F.when(F.col("records") > 0, F.lit("ok")).otherwise(F.lit("rejected"))
    reason = F.when(F.col("records") > 0, F.lit(None)).when(F.col("page_id").isNull(), F.lit("no_page")).otherwise(F.lit("no_data"))
    return out.select("ticker", "dataset", "page_id", "records", status.alias("status"), reason.cast("string").alias("reason"))


def export_json(
    requests: DataFrame,
    pages: DataFrame,
    root: str,
) -> DataFrame:
    """Write every ok dataset as JSON records, one folder per dataset and ticker.

    Statement grids go under ``root/statements``, competitor rows under ``root/comps`` and
    key-data pairs under ``root/key_data``, each partitioned by dataset and ticker. Written
    partitions are replaced; others are left alone. The chosen pages are parsed once and their
    grids are built once. Both are written to the shared folder, so the status and all three
    exports reuse them. Returns the per-request status.
    """
    chosen = chosen_pages(requests, pages.select("page_id", "ticker", "dataset", "fetched_at"))
    ids = chosen.select("page_id").where(F.col("page_id").isNotNull()).distinct()
    extracted = materialize(c.extract_pages(pages.join(ids, "page_id", "left_semi")), "company-pages")
    grids = materialize(statement_grid_for(extracted), "statement-grids")
    status = materialize(export_status(chosen, extracted, grids), "export-status")
    ok = status.where(F.col("status") == "ok").select("ticker", "dataset", "page_id")
    writes = {
        "statements": (grids, F.col("dataset").startswith("fin_"), ["item", "period", "value"]),
        "comps": (c.competitors(extracted), F.col("dataset") == "comps", ["pos", "name", "chg", "market_cap"]),
        "key_data": (c.key_values(extracted), F.col("dataset") == "key_data", ["pos", "label", "value"]),
    }
    for name, (records, exported, fields) in writes.items():
        files = ok.where(exported)
        # Each (dataset, ticker) folder holds one chosen page's rows, so hashing on the page
        # keeps tasks small and writes one file per folder rather than one per task and folder.
        # It also serves the join, whichever way Spark joins. With a number given, Spark doesn't
        # merge them into a few tasks by size.
        (
            records.select("page_id", *fields)
            .repartition(files.count() // FILES_PER_TASK + 1, "page_id")
            .join(files, "page_id")
            .select(*fields, "dataset", "ticker")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("ignoreNullFields", "false")
            .partitionBy("dataset", "ticker")
            .json(f"{root}/{name}")
        )
    append_parquet(status.where(F.col("status") != "ok"), f"{root}/_rejects")
    return status


def read_records(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """JSON records exported by :func:`export_json`, with many of their small files to a task."""
    records = spark.read.schema(schema).json(folder)
    return records.coalesce(len(records._jdf.inputFiles()) // FILES_PER_TASK + 1)


def read_statement_export(spark: SparkSession, folder: str) -> DataFrame:
    """Statement records exported by :func:`export_json`, typed by a declared schema.

    ``dataset`` and ``ticker`` come from the partition folders.
    """
    return read_records(spark, folder, EXPORT_SCHEMA).select("ticker", "dataset", "item", "period", "value")


def read_facts(spark: SparkSession, root: str) -> DataFrame:
    """All datasets exported by :func:`export_json` as one long table of facts.

    A statement's record is its period, a competitor's its name, and key data are recorded under the
    upper-cased ticker. Of repeated names and labels the last on the page counts.
    """
    key = ["ticker", "dataset", "record", "field"]
    statements = read_statement_export(spark, f"{root}/statements").select(
        "ticker", "dataset", F.col("period").alias("record"), F.col("item").alias("field"), "value"
    )
    comps = read_records(spark, f"{root}/comps", COMPETITOR_SCHEMA).select(
        "ticker",
        "dataset",
        "pos",
        F.col("name").alias("record"),
        F.explode(F.create_map(F.lit("Percentage Change"), "chg", F.lit("Market Capitalization"), "market_cap")).alias(
            "field", "value"
        ),
    )
    labels = read_records(spark, f"{root}/key_data", KEY_DATA_SCHEMA).where(F.col("label").isNotNull()).select(
        "ticker", "dataset", "pos", F.upper("ticker").alias("record"), F.col("label").alias("field"), "value"
    )
    return statements.unionByName(comps.unionByName(labels).groupBy(*key).agg(F.max_by("value", "pos").alias("value")))


# ---- queries over watchlist and company_pages ---------------------------------------------


def watchlist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock symbols of the watchlist."""
    watchlist, _ = _tables(spark, data_dir)
    return c.stock_symbols(watchlist)


def company_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight dataset requests per watched stock symbol."""
    watchlist, _ = _tables(spark, data_dir)
    return c.company_requests(c.stock_symbols(watchlist)).select("ticker", "dataset", "url")


def page_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-data label and value pairs of every overview page."""
    _, pages = _tables(spark, data_dir)
    return c.key_values(pages).drop("fetched_at")


def page_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitor table rows of every overview page."""
    _, pages = _tables(spark, data_dir)
    return c.competitors(pages).drop("fetched_at")


def competitors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitors of each company's latest overview page, labelled for export."""
    _, pages = _tables(spark, data_dir)
    latest = pages.where(F.col("dataset") == "overview").groupBy("ticker").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    rows = c.competitors(pages.join(latest.select("page_id"), "page_id", "left_semi"))
    return rows.select(
        F.upper("ticker").alias("Company"),
        "pos",
        F.col("name").alias("Name"),
        F.col("chg").alias("Percentage Change"),
        F.col("market_cap").alias("Market Capitalization"),
    )


def statement_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement table cells of every statement page."""
    _, pages = _tables(spark, data_dir)
    return c.statement_long(c.statement_rows(pages)).select(
        "page_id", "ticker", "dataset", "pos", "item", "period", "value"
    )


def last_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cell per page, item and period, keeping the last value on the page."""
    _, pages = _tables(spark, data_dir)
    return last_values(c.statement_long(c.statement_rows(pages)))


def statement_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement page completed to a full item-by-period grid."""
    _, pages = _tables(spark, data_dir)
    return statement_grid_for(pages)


def statement_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company, statement and period of the latest pages, one column per line item.

    Spark bounds the number of columns that a pivot may make (``spark.sql.pivotMaxValues``).
    """
    _, pages = _tables(spark, data_dir)
    latest = pages.where(F.col("dataset").startswith("fin_")).groupBy("ticker", "dataset").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    grids = materialize(statement_grid_for(pages.join(latest.select("page_id"), "page_id", "left_semi")), "grids")
    return (
        grids.withColumn("Company", F.upper("ticker"))
        .groupBy("Company", "dataset", "period")
        .pivot("item")
        .agg(F.max_by("value", "page_id"))
    )


def key_data_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per upper-cased company, one column per key-data label (last value wins)."""
    _, pages = _tables(spark, data_dir)
    latest = pages.where(F.col("dataset") == "overview").groupBy("ticker").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    kv = c.key_values(pages.join(latest.select("page_id"), "page_id", "left_semi")).where(F.col("label").isNotNull())
    kv = materialize(kv.select(F.upper("ticker").alias("Company"), "page_id", "pos", "label", "value"), "key-data")
    return kv.groupBy("Company").pivot("label").agg(F.max_by("value", F.struct("page_id", "pos")))


def financials_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every dataset of every watched stock; one status row per ticker and dataset."""
    watchlist, pages = _tables(spark, data_dir)
    requests = c.company_requests(c.stock_symbols(watchlist))
    status = export_json(requests, pages, f"{run_dir(spark, 'financials')}/export")
    return status.select("ticker", "dataset", "records", "status", "reason")


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement grids written as JSON records per dataset and ticker, read back."""
    watchlist, pages = _tables(spark, data_dir)
    requests = c.company_requests(c.stock_symbols(watchlist)).where(F.col("dataset").startswith("fin_"))
    root = f"{run_dir(spark, 'statements')}/export"
    export_json(requests, pages, root)
    return read_statement_export(spark, f"{root}/statements")


def company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported dataset of every watched stock, read back into one long table."""
    watchlist, pages = _tables(spark, data_dir)
    root = f"{run_dir(spark, 'facts')}/export"
    export_json(c.company_requests(c.stock_symbols(watchlist)), pages, root)
    return read_facts(spark, root)


def json_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statement export folder read back with a declared schema."""
    return json_export(spark, data_dir)
