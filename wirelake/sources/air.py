"""Air-quality service replies: catalog listings (countries, states, cities) and city readings.

A city reply's ``data`` is one reading record or, when it has a ``list`` member, several.
Numbers are declared as text and cast, so a quoted number and a bare one read the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirelake.functions.times import loose_instant_ntz
from wirelake.sources.quality import opens_json_object
from wirelake.sources.replies import distinct_replies

CATALOG_LEVELS = {"countries": "country", "states": "state", "cities": "city"}
# Weather icons live at ICON_PREFIX + code + ICON_SUFFIX.
ICON_PREFIX = "https://airvisual.com/images/"
ICON_SUFFIX = ".png"

_RECORD = (
    "city STRING, state STRING, country STRING, location STRUCT<coordinates: ARRAY<DOUBLE>>, "
    "current STRUCT<pollution: STRUCT<ts: STRING, aqius: STRING, mainus: STRING, aqicn: STRING, maincn: STRING>, "
    "weather: STRUCT<ts: STRING, tp: STRING, pr: STRING, hu: STRING, ws: STRING, wd: STRING, ic: STRING>>"
)
CITY_SCHEMA = f"status STRING, data STRUCT<{_RECORD}, list: ARRAY<STRUCT<{_RECORD}>>>"
CATALOG_SCHEMA = "status STRING, data ARRAY<STRUCT<country: STRING, state: STRING, city: STRING>>"


def success_replies(replies: DataFrame, endpoints: list[str], data_kind: str) -> DataFrame:
    """Distinct replies of ``endpoints`` whose body is a success object with ``data`` of a kind."""
    body = F.col("body")
    v = F.try_parse_json(body)
    ok = (
        F.col("endpoint").isin(*endpoints)
        & body.isNotNull()
        & opens_json_object(body)
        & (F.try_variant_get(v, "$.status", "string") == "success")
        & F.try_variant_get(v, "$.data", data_kind).isNotNull()
    )
    cols = replies.select("request_id", "endpoint", "country", "state", "city", "fetched_at", "body")
    return distinct_replies(cols.where(ok))


def reading_reason(replies: DataFrame) -> Column:
    """Why a city reply gives no readings (null when it does)."""
    body = F.col("body")
    v = F.try_parse_json(body)
    return (
        F.when(body.isNull(), F.lit("no_response"))
        .when(F.col("status").isNull() | (F.col("status") != 200), F.lit("http_status"))
        .when(F.trim(body) == "", F.lit("empty"))
        .when(v.isNull(), F.lit("malformed"))
        .when(F.coalesce(F.try_variant_get(v, "$.status", "string"), F.lit("")) != "success", F.lit("fail_status"))
        .when(F.try_variant_get(v, "$.data", "map<string,variant>").isNull(), F.lit("missing_field"))
    )


def catalog_entries(replies: DataFrame) -> DataFrame:
    """One row per listed country, state or city of every successful catalog reply."""
    good = success_replies(replies, list(CATALOG_LEVELS), "array<variant>")
    rows = good.select(
        "request_id",
        "endpoint",
        F.col("country").alias("req_country"),
        F.col("state").alias("req_state"),
        F.posexplode(F.from_json("body", CATALOG_SCHEMA).getField("data")).alias("pos", "e"),
    )
    ep = F.col("endpoint")
    return rows.select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        F.element_at(F.create_map(*[F.lit(x) for kv in CATALOG_LEVELS.items() for x in kv]), ep).alias("level"),
        F.when(ep == "countries", F.col("e.country")).otherwise(F.col("req_country")).alias("country"),
        F.when(ep == "states", F.col("e.state")).when(ep == "cities", F.col("req_state")).alias("state"),
        F.when(ep == "cities", F.col("e.city")).alias("city"),
    )


def crawl(entries: DataFrame) -> DataFrame:
    """Distinct (country, state, city) reachable from listed countries through states to cities.

    Each level keeps only the listings requested for a place reached at the level above.
    """
    countries = entries.where(F.col("level") == "country").select("country").distinct()
    states = (
        entries.where(F.col("level") == "state").select("country", "state").distinct()
        .join(countries, "country", "left_semi")
    )
    cities = (
        entries.where(F.col("level") == "city").select("country", "state", "city").distinct()
        .join(states, ["country", "state"], "left_semi")
    )
    return cities


def readings(replies: DataFrame) -> DataFrame:
    """One raw row per reading record of every successful city reply."""
    good = success_replies(replies, ["city"], "map<string,variant>")
    parsed = good.select("request_id", "fetched_at", F.from_json("body", CITY_SCHEMA).getField("data").alias("d"))
    single = F.array(
        F.struct(
            F.col("d.city").alias("city"),
            F.col("d.state").alias("state"),
            F.col("d.country").alias("country"),
            F.col("d.location").alias("location"),
            F.col("d.current").alias("current"),
        )
    )
    records = F.when(F.col("d.list").isNotNull(), F.col("d.list")).otherwise(single)
    rows = parsed.select("request_id", "fetched_at", F.posexplode(records).alias("rec_pos", "r"))

    def num(path: str, kind: str) -> Column:
        return F.col(path).try_cast(kind)

    return rows.select(
        "request_id",
        "fetched_at",
        F.col("rec_pos").cast("int").alias("rec_pos"),
        F.col("r.city").alias("city"),
        F.col("r.state").alias("state"),
        F.col("r.country").alias("country"),
        F.col("r.location.coordinates").alias("coordinates"),
        F.col("r.current.pollution.ts").alias("pollution_ts"),
        num("r.current.pollution.aqius", "bigint").alias("aqius"),
        F.col("r.current.pollution.mainus").alias("mainus"),
        num("r.current.pollution.aqicn", "bigint").alias("aqicn"),
        F.col("r.current.pollution.maincn").alias("maincn"),
        F.col("r.current.weather.ts").alias("weather_ts"),
        num("r.current.weather.tp", "double").alias("tp"),
        num("r.current.weather.pr", "double").alias("pr"),
        num("r.current.weather.hu", "double").alias("hu"),
        num("r.current.weather.ws", "double").alias("ws"),
        num("r.current.weather.wd", "double").alias("wd"),
        F.col("r.current.weather.ic").alias("ic"),
        F.col("r.current.pollution").isNotNull().alias("_has_pollution"),
        F.col("r.current.weather").isNotNull().alias("_has_weather"),
    )


def records(rows: DataFrame, coord_order: str = "lat_lon") -> DataFrame:
    """Readings renamed into nested ``weather``, ``pollution`` and ``sys`` records.

    ``coord_order`` says how the coordinate array is read: ``lat_lon`` (the default) takes
    the first value as latitude and the last as longitude; ``lon_lat`` the reverse.
    """
    first = F.try_element_at(F.col("coordinates"), F.lit(1))
    last = F.try_element_at(F.col("coordinates"), F.lit(-1))
    lat, lon = (first, last) if coord_order == "lat_lon" else (last, first)
    weather = F.when(
        F.col("_has_weather"),
        F.struct(
            loose_instant_ntz(F.col("weather_ts")).alias("weather_ts"),
            F.col("tp").alias("temp_c"),
            F.col("pr").alias("pressure_hpa"),
            F.col("hu").alias("humidity_perc"),
            F.col("ws").alias("wind_speed_m_s"),
            F.col("wd").alias("wind_direction_deg"),
            F.concat(F.lit(ICON_PREFIX), F.col("ic"), F.lit(ICON_SUFFIX)).alias("icon"),
        ),
    )
    pollution = F.when(
        F.col("_has_pollution"),
        F.struct(
            loose_instant_ntz(F.col("pollution_ts")).alias("pollution_ts"),
            F.col("aqius").alias("aqi_us_epa"),
            F.col("aqicn").alias("aqi_china_mep"),
            F.col("mainus").alias("main_pollutant_us"),
            F.col("maincn").alias("main_pollutant_cn"),
        ),
    )
    sys = F.struct(
        "country", "state", "city", F.struct(lat.alias("lat"), lon.alias("lon")).alias("coord")
    )
    return rows.select(
        "request_id", "fetched_at", "rec_pos", weather.alias("weather"), pollution.alias("pollution"), sys.alias("sys")
    )


def flat(recs: DataFrame) -> DataFrame:
    """Records unnested into one wide row, timestamps replaced by UTC dates and times."""
    return recs.select(
        "request_id",
        "fetched_at",
        "rec_pos",
        "weather.temp_c",
        "weather.pressure_hpa",
        "weather.humidity_perc",
        "weather.wind_speed_m_s",
        "weather.wind_direction_deg",
        "weather.icon",
        "pollution.aqi_us_epa",
        "pollution.aqi_china_mep",
        "pollution.main_pollutant_us",
        "pollution.main_pollutant_cn",
        "sys.country",
        "sys.state",
        "sys.city",
        "sys.coord",
        F.to_date("pollution.pollution_ts").alias("pollution_date"),
        F.date_format("pollution.pollution_ts", "HH:mm:ss").alias("pollution_time"),
        F.to_date("weather.weather_ts").alias("weather_date"),
        F.date_format("weather.weather_ts", "HH:mm:ss").alias("weather_time"),
    )
