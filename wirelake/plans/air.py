"""Air-quality job: catalog crawl and city readings -> a date-partitioned warehouse table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.operators.conform import conform
from wirelake.operators.lookup import decode
from wirelake.session import prepare, run_dir
from wirelake.sinks.store import append_parquet
from wirelake.sinks.warehouse import warehouse_append as append_to_warehouse
from wirelake.sources import air
from wirelake.sources.replies import read_table

REPLIES = "air_replies"
CODES = "code_labels"

FLAT_COLUMNS = [
    "request_id",
    "rec_pos",
    "temp_c",
    "pressure_hpa",
    "humidity_perc",
    "wind_speed_m_s",
    "wind_direction_deg",
    "icon",
    "aqi_us_epa",
    "aqi_china_mep",
    "main_pollutant_us",
    "main_pollutant_cn",
    "country",
    "state",
    "city",
    "coord",
    "pollution_date",
    "pollution_time",
    "weather_date",
    "weather_time",
]
RECORD_COLUMNS = ["request_id", "rec_pos", "weather", "pollution", "sys"]


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, REPLIES)


def _dataset_name(root: str) -> str:
    """Catalog database name for the warehouse under ``root`` (one per root folder)."""
    return "air_" + hashlib.sha1(root.encode()).hexdigest()[:16]


def reading_rejects(replies: DataFrame) -> DataFrame:
    """City replies that give no readings, with their reason (bodies are not shuffled)."""
    city = replies.where(F.col("endpoint") == "city")
    return (
        city.withColumn("reason", air.reading_reason(city))
        .where(F.col("reason").isNotNull())
        .select("request_id", "country", "state", "city", "fetched_at", "status", "reason")
        .distinct()
    )


def unlisted_places(replies: DataFrame) -> DataFrame:
    """City requests whose (country, state, city) the crawled catalog does not list."""
    reached = air.crawl(air.catalog_entries(replies))
    requested = replies.where(F.col("endpoint") == "city").select("request_id", "country", "state", "city")
    return requested.join(reached, ["country", "state", "city"], "left_anti").withColumn("reason", F.lit("not_in_catalog"))


def load_readings(replies: DataFrame, root: str) -> DataFrame:
    """Append city readings to the warehouse table ``readings`` partitioned by pollution date.

    Failed replies go to ``root/rejects``; requests for places the catalog does not list are
    reported in ``root/unlisted`` (their readings are still loaded).
    """
    append_parquet(reading_rejects(replies), f"{root}/rejects")
    append_parquet(unlisted_places(replies), f"{root}/unlisted")
    rows = air.flat(air.records(air.readings(replies))).select(*FLAT_COLUMNS)
    good, bad = conform(rows, required=[])
    return append_to_warehouse(good, _dataset_name(root), "readings", f"{root}/warehouse", ["pollution_date"])


# ---- queries over landed air_replies -------------------------------------------------------


def air_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country, state or city listed by the catalog replies."""
    return air.catalog_entries(_replies(spark, data_dir))


def air_catalog_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (country, state, city) reachable by walking the catalog."""
    return air.crawl(air.catalog_entries(_replies(spark, data_dir)))


def air_quality_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per reading record of the city replies."""
    return air.readings(_replies(spark, data_dir)).drop("fetched_at", "_has_pollution", "_has_weather")


def air_quality_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as nested weather, pollution and place records."""
    return air.records(air.readings(_replies(spark, data_dir))).select(*RECORD_COLUMNS)


def air_quality_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings flattened into one wide row each."""
    return air.flat(air.records(air.readings(_replies(spark, data_dir)))).select(*FLAT_COLUMNS)


def air_quality_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse table after one load of every city reading."""
    r = _replies(spark, data_dir)
    return load_readings(r, run_dir(spark, "air")).select(*FLAT_COLUMNS)


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollutant and icon codes of each reading with their dictionary labels."""
    rows = air.readings(_replies(spark, data_dir)).select("request_id", "rec_pos", "mainus", "ic")
    codes = read_table(spark, data_dir, CODES)
    rows = decode(rows, codes, "pollutant", "mainus", "pollutant_label")
    rows = decode(rows, codes, "icon", "ic", "icon_label")
    return rows.select("request_id", "rec_pos", "mainus", "pollutant_label", "ic", "icon_label")


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse table after appending the nested records twice (appends never dedupe)."""
    recs = air.records(air.readings(_replies(spark, data_dir))).select(*RECORD_COLUMNS)
    root = run_dir(spark, "air-records")
    out = None
    for _ in range(2):
        out = append_to_warehouse(recs, _dataset_name(root), "records", f"{root}/warehouse")
    return out.select(*RECORD_COLUMNS)
