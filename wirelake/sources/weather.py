"""Weather service replies: geocoding candidates, current observations and 5-day forecasts.

Envelopes vary by endpoint (a top-level array, a ``list`` member, or one object), so the body
is parsed once into a VARIANT and records are picked from whichever envelope is present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirelake.functions.times import epoch_seconds_ntz
from wirelake.sources.quality import opens_json_object
from wirelake.sources.replies import distinct_replies

# Condition icons live at ICON_PREFIX + code + ICON_SUFFIX.
ICON_PREFIX = "https://openweathermap.org/img/wn/"
ICON_SUFFIX = "@2x.png"

GEO_SCHEMA = (
    "ARRAY<STRUCT<name: STRING, local_names: MAP<STRING, STRING>, lat: DOUBLE, lon: DOUBLE, "
    "country: STRING, state: STRING>>"
)

_OBSERVATION = (
    "dt: STRING, dt_txt: STRING, visibility: STRING, timezone: BIGINT, "
    "main: STRUCT<temp: DOUBLE, feels_like: DOUBLE, temp_min: DOUBLE, temp_max: DOUBLE, pressure: DOUBLE, "
    "humidity: DOUBLE, sea_level: DOUBLE, grnd_level: DOUBLE>, "
    "weather: ARRAY<STRUCT<main: STRING, description: STRING, icon: STRING>>, "
    "wind: STRUCT<speed: DOUBLE, deg: DOUBLE, gust: DOUBLE>, clouds: STRUCT<all: BIGINT>, "
    "rain: STRUCT<`1h`: DOUBLE, `3h`: DOUBLE>, snow: STRUCT<`1h`: DOUBLE, `3h`: DOUBLE>, "
    "coord: STRUCT<lat: DOUBLE, lon: DOUBLE>, "
    "sys: STRUCT<country: STRING, sunrise: BIGINT, sunset: BIGINT, pod: STRING, timezone: BIGINT, "
    "coord: STRUCT<lat: DOUBLE, lon: DOUBLE>>"
)
CURRENT_SCHEMA = f"STRUCT<{_OBSERVATION}>"
FORECAST_SCHEMA = "STRUCT<" + (
    f"list: ARRAY<STRUCT<{_OBSERVATION}>>, city: STRUCT<country: STRING, timezone: BIGINT, sunrise: BIGINT, "
    "sunset: BIGINT, coord: STRUCT<lat: DOUBLE, lon: DOUBLE>>"
) + ">"

# Members every current observation and forecast step must carry.
CURRENT_REQUIRED = ("main", "weather", "wind", "clouds", "dt", "visibility")
FORECAST_REQUIRED = ("main", "wind", "clouds", "dt", "dt_txt", "visibility")


def _parsed(replies: DataFrame) -> DataFrame:
    body = F.col("body")
    cols = replies.select("request_id", "endpoint", "query", "lat", "lon", "fetched_at", "body")
    usable = cols.where(body.isNotNull() & F.try_parse_json(body).isNotNull())
    return distinct_replies(usable).withColumn("v", F.try_parse_json("body"))


def _present(v: Column, member: str) -> Column:
    m = F.try_variant_get(v, f"$.{member}", "variant")
    return m.isNotNull() & ~F.is_variant_null(m)


def has_all(obs: Column, members: tuple[str, ...]) -> Column:
    """True when the parsed observation holds every member (absent or JSON null count as missing)."""
    cond = F.lit(True)
    for m in members:
        cond = cond & obs.getField(m).isNotNull()
    return cond


def scan(replies: DataFrame) -> DataFrame:
    """One row per record whatever the envelope: array elements, ``list`` elements, or the
    object itself when it holds ``dt`` or ``name``; with its own or enclosing coordinates."""
    p = _parsed(replies)
    v = F.col("v")
    top = F.try_variant_get(v, "$", "array<variant>")
    listed = F.try_variant_get(v, "$.list", "array<variant>")
    lone = F.when(_present(v, "dt") | _present(v, "name"), F.array(v))
    recs = F.coalesce(top, listed, lone)
    rows = p.select("request_id", "endpoint", "v", F.posexplode(recs).alias("pos", "r"))

    def coord(axis: str) -> Column:
        return F.coalesce(
            F.try_variant_get(F.col("r"), f"$.{axis}", "double"),
            F.try_variant_get(F.col("r"), f"$.coord.{axis}", "double"),
            F.try_variant_get(F.col("v"), f"$.city.coord.{axis}", "double"),
        )

    return rows.select(
        "request_id",
        "endpoint",
        F.col("pos").cast("int").alias("pos"),
        F.try_variant_get(F.col("r"), "$.dt", "bigint").alias("dt"),
        coord("lat").alias("lat"),
        coord("lon").alias("lon"),
    )


def geo_candidates(replies: DataFrame) -> DataFrame:
    """One row per candidate place of every geocoding reply that is a JSON array."""
    p = _parsed(replies.where(F.col("endpoint") == "geo"))
    p = p.where(F.try_variant_get(F.col("v"), "$", "array<variant>").isNotNull())
    rows = p.select("request_id", "query", "fetched_at", F.posexplode(F.from_json("body", GEO_SCHEMA)).alias("cand_pos", "c"))
    return rows.select(
        "request_id",
        "fetched_at",
        F.col("cand_pos").cast("int").alias("cand_pos"),
        "query",
        F.col("c.name").alias("name"),
        F.col("c.country").alias("country"),
        F.col("c.state").alias("state"),
        F.try_element_at(F.col("c.local_names"), F.lit("en")).alias("local_name_en"),
        F.try_element_at(F.col("c.local_names"), F.lit("zh")).alias("local_name_zh"),
        F.struct(F.col("c.lat").alias("lat"), F.col("c.lon").alias("lon")).alias("coord"),
    )


def pick_candidates(replies: DataFrame, index: int = 0, country: str | None = None) -> DataFrame:
    """The candidate of rank ``index`` per geocoding reply, optionally among one country's.

    Ranking happens inside each reply's own candidate array, so no shuffle is needed.
    """
    p = _parsed(replies.where(F.col("endpoint") == "geo"))
    p = p.where(F.try_variant_get(F.col("v"), "$", "array<variant>").isNotNull())
    cands = F.transform(
        F.from_json("body", GEO_SCHEMA), lambda c, i: F.struct(i.cast("int").alias("cand_pos"), c.alias("c"))
    )
    if country is not None:
        cands = F.filter(cands, lambda x: x["c"]["country"] == F.lit(country))
    chosen = F.try_element_at(cands, F.lit(index + 1))
    out = p.select("request_id", "query", "fetched_at", chosen.alias("x")).where(F.col("x").isNotNull())
    return out.select(
        "request_id",
        "fetched_at",
        "query",
        F.col("x.cand_pos").alias("cand_pos"),
        F.col("x.c.name").alias("name"),
        F.col("x.c.country").alias("country"),
        F.col("x.c.lat").alias("lat"),
        F.col("x.c.lon").alias("lon"),
    )


def _measures(o: str) -> list[Column]:
    m = F.col(f"{o}.main")
    return [
        m.getField("temp").alias("temp_c"),
        m.getField("feels_like").alias("feels_like_c"),
        m.getField("temp_min").alias("temp_min_c"),
        m.getField("temp_max").alias("temp_max_c"),
        m.getField("pressure").alias("pressure_hpa"),
        m.getField("humidity").alias("humidity_perc"),
        m.getField("sea_level").alias("sea_level_hpa"),
        m.getField("grnd_level").alias("grnd_level_hpa"),
    ]


def _precip(o: str, kind: str) -> Column:
    p = F.col(f"{o}.{kind}")
    return F.struct(p.getField("1h").alias("1h_mm"), p.getField("3h").alias("3h_mm"))


def conditions(o: str) -> Column:
    """Conditions of an observation with icon URLs, in order."""
    return F.transform(
        F.col(f"{o}.weather"),
        lambda w: F.struct(
            w["main"].alias("main"),
            w["description"].alias("description"),
            F.concat(F.lit(ICON_PREFIX), w["icon"], F.lit(ICON_SUFFIX)).alias("icon"),
        ),
    )


def _common(o: str) -> list[Column]:
    wind = F.col(f"{o}.wind")
    return [
        F.col(f"{o}.visibility").try_cast("bigint").alias("visibility_metres"),
        F.struct(
            wind.getField("speed").alias("speed_m_s"), wind.getField("deg").alias("deg"), wind.getField("gust").alias("gust_m_s")
        ).alias("wind"),
        F.col(f"{o}.clouds.all").alias("cloudiness_perc"),
        _precip(o, "rain").alias("rain"),
        _precip(o, "snow").alias("snow"),
    ]


def _current_observations(replies: DataFrame) -> DataFrame:
    """The parsed observation ``o`` of each current-weather reply, with the place it was asked for."""
    p = _parsed(replies.where(F.col("endpoint") == "weather"))
    p = p.where(opens_json_object(F.col("body")))
    return p.select(
        "request_id", "fetched_at", F.struct("lat", "lon").alias("place"), F.from_json("body", CURRENT_SCHEMA).alias("o")
    )


def _forecast_observations(replies: DataFrame) -> DataFrame:
    """The parsed steps ``o`` of each forecast reply, with the place it was asked for."""
    p = _parsed(replies.where(F.col("endpoint") == "forecast"))
    p = p.where(F.try_variant_get(F.col("v"), "$.list", "array<variant>").isNotNull())
    parsed = p.select(
        "request_id", "fetched_at", F.struct("lat", "lon").alias("place"), F.from_json("body", FORECAST_SCHEMA).alias("f")
    )
    return parsed.select(
        "request_id", "fetched_at", "place", F.col("f.city").alias("city"), F.posexplode("f.list").alias("pos", "o")
    )


def incomplete_observations(replies: DataFrame) -> DataFrame:
    """Current observations and forecast steps that lack a required member."""
    current = _current_observations(replies).where(~has_all(F.col("o"), CURRENT_REQUIRED))
    steps = _forecast_observations(replies).where(~has_all(F.col("o"), FORECAST_REQUIRED))
    return current.select("request_id", F.lit(0).alias("pos"), F.lit("weather").alias("endpoint")).unionByName(
        steps.select("request_id", "pos", F.lit("forecast").alias("endpoint"))
    ).withColumn("reason", F.lit("missing_field"))


def current_records(replies: DataFrame) -> DataFrame:
    """One nested record per complete current-weather reply."""
    o = _current_observations(replies).where(has_all(F.col("o"), CURRENT_REQUIRED))
    return o.select(
        "request_id",
        "fetched_at",
        "place",
        F.struct(*_measures("o")).alias("main"),
        F.col("o.visibility").try_cast("bigint").alias("visibility_metres"),
        conditions("o").alias("weather"),
        *_common("o")[1:],
        F.col("o.sys.country").alias("country"),
        epoch_seconds_ntz(F.col("o.sys.sunrise")).alias("sunrise"),
        epoch_seconds_ntz(F.col("o.sys.sunset")).alias("sunset"),
        F.col("o.coord").alias("coord"),
        epoch_seconds_ntz(F.col("o.dt").try_cast("bigint")).alias("date"),
        F.col("o.timezone").alias("timezone_shift_s"),
    )


def forecast_steps(replies: DataFrame) -> DataFrame:
    """One row per complete forecast step with its envelope fallbacks resolved."""
    steps = _forecast_observations(replies).where(has_all(F.col("o"), FORECAST_REQUIRED))
    sys = F.col("o.sys")
    city = F.col("city")
    return steps.select(
        "request_id",
        "fetched_at",
        "place",
        F.col("pos").cast("int").alias("pos"),
        *_measures("o"),
        *_common("o"),
        F.coalesce(sys.getField("country"), city.getField("country")).alias("country"),
        sys.getField("pod").alias("part_of_day"),
        F.coalesce(sys.getField("coord"), F.col("o.coord"), city.getField("coord")).alias("coord"),
        F.coalesce(sys.getField("timezone"), F.col("o.timezone"), city.getField("timezone")).alias("timezone_shift_s"),
        epoch_seconds_ntz(F.coalesce(sys.getField("sunrise"), city.getField("sunrise"))).alias("sunrise"),
        epoch_seconds_ntz(F.coalesce(sys.getField("sunset"), city.getField("sunset"))).alias("sunset"),
        epoch_seconds_ntz(F.col("o.dt").try_cast("bigint")).alias("measured"),
        F.try_to_timestamp(F.col("o.dt_txt"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias("forecasted"),
        conditions("o").alias("weather"),
    )
