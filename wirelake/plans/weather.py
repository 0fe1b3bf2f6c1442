"""Weather job: city -> geocoding candidate -> current weather and forecast -> four tables.

Geocoding, current and forecast replies are landed separately; a current or forecast reply
belongs to a geocoding request when it was fetched at the chosen coordinates within a short
window after it. Observations are flattened into parent tables with a condition child table
keyed by ``(request_id, pos)``, conformed to the warehouse schema and appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.functions.times import utc_date, utc_time
from wirelake.operators.conform import conform
from wirelake.session import prepare, run_dir
from wirelake.sinks.store import append_parquet, materialize
from wirelake.sinks.warehouse import warehouse_append
from wirelake.sources import weather as w
from wirelake.sources.replies import read_table

REPLIES = "weather_replies"
LINK_WINDOW_MINUTES = 10

MAIN_FIELDS = [
    "temp_c",
    "feels_like_c",
    "temp_min_c",
    "temp_max_c",
    "pressure_hpa",
    "humidity_perc",
    "sea_level_hpa",
    "grnd_level_hpa",
]
FORECAST_COLUMNS = [
    "request_id",
    "pos",
    *MAIN_FIELDS,
    "visibility_metres",
    "wind",
    "cloudiness_perc",
    "rain",
    "snow",
    "country",
    "part_of_day",
    "coord",
    "forecasted_date",
    "timezone_shift_s",
    "sunrise_date",
    "sunrise_time",
    "sunset_date",
    "sunset_time",
    "measure_date",
    "measure_time",
    "forecasted_time",
]
CURRENT_COLUMNS = [
    "request_id",
    *MAIN_FIELDS,
    "visibility_metres",
    "weather",
    "wind",
    "cloudiness_perc",
    "rain",
    "snow",
    "country",
    "part_of_day",
    "coord",
    "forecasted_date",
    "timezone_shift_s",
    "sunrise_date",
    "sunrise_time",
    "sunset_date",
    "sunset_time",
    "measure_date",
    "measure_time",
]
RECORD_COLUMNS = [
    "request_id",
    "main",
    "visibility_metres",
    "weather",
    "wind",
    "cloudiness_perc",
    "rain",
    "snow",
    "country",
    "sunrise",
    "sunset",
    "coord",
    "date",
    "timezone_shift_s",
]
CONDITION_COLUMNS = ["request_id", "pos", "cond_pos", "forecasted_date", "main", "description", "icon"]
REQUIRED_DATES = ["forecasted_date", "sunrise_date", "sunset_date", "measure_date"]
CURRENT_REQUIRED_DATES = ["sunrise_date", "sunset_date", "measure_date"]
MATCH_MINUTES = 90


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, REPLIES)


def _split_times(df: DataFrame, pairs: dict[str, str]) -> DataFrame:
    cols = {}
    for prefix, source in pairs.items():
        cols[f"{prefix}_date"] = utc_date(F.col(source))
        cols[f"{prefix}_time"] = utc_time(F.col(source))
    return df.withColumns(cols)


def forecast_rows(replies: DataFrame) -> DataFrame:
    """Forecast steps flattened with dates and times split (conditions kept aside as ``weather``)."""
    steps = w.forecast_steps(replies)
    steps = _split_times(steps, {"measure": "measured", "sunrise": "sunrise", "sunset": "sunset"})
    return steps.withColumns(
        {"forecasted_date": utc_date(F.col("forecasted")), "forecasted_time": utc_time(F.col("forecasted"))}
    )


def current_rows(replies: DataFrame) -> DataFrame:
    """Current observations flattened, keeping the conditions list."""
    recs = w.current_records(replies)
    flat = recs.select(
        "request_id",
        "fetched_at",
        "place",
        *[F.col(f"main.{f}").alias(f) for f in MAIN_FIELDS],
        *[c for c in RECORD_COLUMNS if c not in ("request_id", "main")],
    )
    flat = _split_times(flat, {"measure": "date", "sunrise": "sunrise", "sunset": "sunset"})
    return flat.withColumns(
        {"part_of_day": F.lit(None).cast("string"), "forecasted_date": F.lit(None).cast("timestamp_ntz")}
    )


def condition_rows(current: DataFrame, forecast: DataFrame) -> DataFrame:
    """One row per observation and condition; an observation without any gives one null row."""
    cur = current.select("request_id", F.lit(0).alias("pos"), F.lit(None).cast("timestamp_ntz").alias("forecasted_date"), "weather")
    fc = forecast.select("request_id", "pos", F.col("forecasted").alias("forecasted_date"), "weather")
    obs = cur.unionByName(fc)
    return obs.select(
        "request_id", "pos", "forecasted_date", F.posexplode_outer("weather").alias("cond_pos", "c")
    ).select(
        "request_id",
        "pos",
        F.col("cond_pos").cast("int").alias("cond_pos"),
        "forecasted_date",
        F.col("c.main").alias("main"),
        F.col("c.description").alias("description"),
        F.col("c.icon").alias("icon"),
    )


def link_replies(replies: DataFrame, index: int = 0, country: str | None = None) -> DataFrame:
    """Pairs of a geocoding request with the current and forecast replies fetched for it.

    A reply belongs to a geocoding request when its coordinates equal the chosen ones exactly
    and it was fetched within ``LINK_WINDOW_MINUTES`` after the geocoding reply.
    """
    chosen = w.pick_candidates(replies, index, country).select(
        F.col("request_id").alias("geo_request_id"), F.col("fetched_at").alias("geo_at"), "lat", "lon"
    )
    obs = replies.where(F.col("endpoint").isin("weather", "forecast")).select(
        "request_id", "endpoint", F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"), "fetched_at"
    ).distinct()
    # Only observations of the same or the next window's length of time can match, so a place that
    # is polled very often does not pair all its polls.
    span = 60 * LINK_WINDOW_MINUTES
    slot = F.floor(F.unix_timestamp("geo_at") / span)
    chosen = chosen.withColumn("slot", F.explode(F.array(slot, slot + 1)))
    obs = obs.withColumn("o_slot", F.floor(F.unix_timestamp("fetched_at") / span))
    window_end = F.col("geo_at") + F.expr(f"INTERVAL {LINK_WINDOW_MINUTES} MINUTES")
    cond = (
        (obs["o_lat"] == chosen["lat"])
        & (obs["o_lon"] == chosen["lon"])
        & (obs["o_slot"] == chosen["slot"])
        & (obs["fetched_at"] >= chosen["geo_at"])
        & (obs["fetched_at"] <= window_end)
    )
    return chosen.join(obs, cond).select("geo_request_id", "endpoint", "request_id", "lat", "lon")


def geo_rejects(replies: DataFrame, index: int = 0, country: str | None = None) -> DataFrame:
    """Geocoding requests without a chosen candidate: their city cannot be located."""
    geo = replies.where(F.col("endpoint") == "geo").select("request_id", "query", "fetched_at", "status").distinct()
    chosen = w.pick_candidates(replies, index, country).select("request_id")
    return geo.join(chosen, "request_id", "left_anti").withColumn("reason", F.lit("no_coordinates"))


def nearest_temperatures(times: DataFrame, observed: DataFrame) -> DataFrame:
    """The temperature observed nearest to each of the distinct ``times`` (lat, lon, at) at the same place.

    Observations up to ``MATCH_MINUTES`` away count; ties take the earlier one, then the smaller
    request id. Both sides meet in slots of that length, so an observation is compared only with the
    few times around it, however often a place is polled.
    """
    span = 60 * MATCH_MINUTES
    slot = F.floor(F.unix_seconds("at") / span)
    wanted = times.withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1)))
    seen = observed.withColumn("slot", F.floor(F.unix_seconds("seen_at") / span))
    away = F.abs(F.unix_micros("seen_at") - F.unix_micros("at"))
    near = wanted.join(seen, ["lat", "lon", "slot"]).where(away <= span * 1_000_000)
    return near.groupBy("lat", "lon", "at").agg(
        F.min_by("observed_c", F.struct(away, F.col("seen_at"), F.col("request_id"))).alias("observed_c")
    )


def temperature_errors(forecast: DataFrame, current: DataFrame) -> DataFrame:
    """Errors of forecast temperatures against the nearest observation, per whole days ahead.

    ``forecast`` and ``current`` are the outputs of :func:`forecast_rows` and :func:`current_rows`.
    Forecasts for a time before they were fetched, and those without an observation nearby, are left out.
    """
    ahead = forecast.where(F.col("temp_c").isNotNull()).select(
        "place.lat", "place.lon", "fetched_at", F.col("measured").cast("timestamp").alias("at"), "temp_c"
    ).where(F.col("at") >= F.col("fetched_at"))
    seen = current.where(F.col("temp_c").isNotNull() & F.col("date").isNotNull()).select(
        "place.lat", "place.lon", F.col("date").cast("timestamp").alias("seen_at"), "request_id",
        F.col("temp_c").alias("observed_c"),
    )
    nearest = nearest_temperatures(ahead.select("lat", "lon", "at").distinct(), seen)
    error = F.col("temp_c") - F.col("observed_c")
    return (
        ahead.join(nearest, ["lat", "lon", "at"])
        .groupBy(F.timestamp_diff("DAY", "fetched_at", "at").cast("int").alias("days_ahead"))
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(error).alias("bias_c"),
            F.avg(F.abs(error)).alias("mean_abs_error_c"),
            F.sqrt(F.avg(error * error)).alias("rmse_c"),
        )
    )


def _dataset_name(root: str) -> str:
    """Catalog database name for the warehouse under ``root`` (one per root folder)."""
    return "weather_" + hashlib.sha1(root.encode()).hexdigest()[:16]


def load_weather(replies: DataFrame, root: str) -> dict[str, DataFrame]:
    """Load linked current and forecast observations into four warehouse tables.

    Returns the stored tables by name: ``forecast``, ``current``, ``forecast_conditions`` and
    ``current_conditions``. Cities without coordinates and observations lacking a required
    field or date are written to rejects under ``root``.
    """
    append_parquet(geo_rejects(replies), f"{root}/rejects/geocoding")
    linked = materialize(link_replies(replies).select("request_id").distinct(), "linked")
    append_parquet(
        w.incomplete_observations(replies).join(linked, "request_id", "left_semi"), f"{root}/rejects/observations"
    )
    fc = materialize(forecast_rows(replies).join(linked, "request_id", "left_semi"), "forecast")
    cur = materialize(current_rows(replies).join(linked, "request_id", "left_semi"), "current")
    dataset, location = _dataset_name(root), f"{root}/warehouse"
    good_fc, bad_fc = conform(fc.select(*FORECAST_COLUMNS), REQUIRED_DATES)
    good_cur, bad_cur = conform(cur.select(*CURRENT_COLUMNS), CURRENT_REQUIRED_DATES)
    append_parquet(bad_fc, f"{root}/rejects/forecast")
    append_parquet(bad_cur, f"{root}/rejects/current")
    # Conditions are stored for the observations that are stored themselves.
    fc, cur = fc.dropna(subset=REQUIRED_DATES), cur.dropna(subset=CURRENT_REQUIRED_DATES)
    return {
        "forecast": warehouse_append(good_fc, dataset, "forecast", location),
        "current": warehouse_append(good_cur, dataset, "current", location),
        "forecast_conditions": warehouse_append(
            condition_rows(cur.limit(0), fc), dataset, "forecast_conditions", location
        ),
        "current_conditions": warehouse_append(
            condition_rows(cur, fc.limit(0)), dataset, "current_conditions", location
        ),
    }


# ---- queries over landed weather_replies ---------------------------------------------------


def weather_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every reply, whatever its envelope."""
    return w.scan(_replies(spark, data_dir))


def geocode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per geocoding candidate."""
    return w.geo_candidates(_replies(spark, data_dir)).drop("fetched_at")


def pick_candidate(spark: SparkSession, data_dir: str, index: int = 0, country: str | None = None) -> DataFrame:
    """The chosen candidate of each geocoding request."""
    return w.pick_candidates(_replies(spark, data_dir), index, country).drop("fetched_at")


def locate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and forecast replies linked to each chosen geocoding result."""
    return link_replies(_replies(spark, data_dir))


def weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested current-weather records."""
    return w.current_records(_replies(spark, data_dir)).select(*RECORD_COLUMNS)


def forecast_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per forecast step."""
    return forecast_rows(_replies(spark, data_dir)).select(*FORECAST_COLUMNS)


def current_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per current-weather reply, keeping its conditions."""
    return current_rows(_replies(spark, data_dir)).select(*CURRENT_COLUMNS)


def weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition child rows of current and forecast observations."""
    r = _replies(spark, data_dir)
    return condition_rows(current_rows(r), forecast_rows(r)).select(*CONDITION_COLUMNS)


def weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored forecast table after loading every reply reached from a chosen geocoding candidate."""
    return load_weather(_replies(spark, data_dir), run_dir(spark, "weather"))["forecast"]


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows conformed to the warehouse schema; rows missing a required date go to a rejects table."""
    rows = materialize(forecast_rows(_replies(spark, data_dir)).select(*FORECAST_COLUMNS), "forecast")
    good, rejects = conform(rows, REQUIRED_DATES)
    append_parquet(rejects, f"{run_dir(spark, 'conform')}/rejects")
    return good


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far temperature forecasts were off the weather observed later, by days ahead."""
    r = _replies(spark, data_dir)
    return temperature_errors(forecast_rows(r), current_rows(r))
