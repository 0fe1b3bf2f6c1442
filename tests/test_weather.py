"""Weather job checked against reference SQL and a Python reading of the JSON replies."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, duck
from wirelake.plans import weather as wp
from wirelake.plans.sql import reference_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def _replies(spark, data):
    out, seen = [], set()
    for r in spark.read.parquet(f"{data}/weather_replies.parquet").collect():
        if r.request_id in seen:
            continue
        seen.add(r.request_id)
        try:
            body = json.loads(r.body) if r.body is not None else None
        except ValueError:
            body = None
        out.append((r, body))
    return out


def _present(d, k):
    return isinstance(d, dict) and d.get(k) is not None


def test_geocode_records(spark, data):
    assert_same(wp.geocode_records(spark, data), duck(data), reference_sql("geocode_candidates"))


def test_scan_matches_python(spark, data):
    want = {}
    for r, b in _replies(spark, data):
        if b is None:
            continue
        if isinstance(b, list):
            recs = b
        elif isinstance(b, dict) and isinstance(b.get("list"), list):
            recs = b["list"]
        elif _present(b, "dt") or _present(b, "name"):
            recs = [b]
        else:
            recs = []
        city = (b.get("city") or {}).get("coord") or {} if isinstance(b, dict) else {}
        for pos, rec in enumerate(recs):
            rec = rec if isinstance(rec, dict) else {}
            coord = rec.get("coord") or {}

            def pick(axis):
                for v in (rec.get(axis), coord.get(axis), city.get(axis)):
                    if v is not None:
                        return float(v)
                return None

            want[(r.request_id, pos)] = (r.endpoint, rec.get("dt"), pick("lat"), pick("lon"))
    got = {(x.request_id, x.pos): (x.endpoint, x.dt, x.lat, x.lon) for x in wp.weather_scan(spark, data).collect()}
    assert got == want


def test_pick_candidate_with_country_filter(spark, sf001):
    cands = wp.geocode_records(spark, sf001).collect()
    by_req = {}
    for c in sorted(cands, key=lambda c: (c.request_id, c.cand_pos)):
        by_req.setdefault(c.request_id, []).append(c)
    for index, country in ((0, None), (1, None), (0, "ST")):
        got = {r.request_id: r.cand_pos for r in wp.pick_candidate(spark, sf001, index, country).collect()}
        want = {}
        for rid, cs in by_req.items():
            pool = [c for c in cs if country is None or c.country == country]
            if len(pool) > index:
                want[rid] = pool[index].cand_pos
        assert got == want


def test_locate_links_within_window(spark, sf001):
    replies = {r.request_id: r for r, _ in _replies(spark, sf001)}
    chosen = {r.request_id: r for r in wp.pick_candidate(spark, sf001).collect()}
    want = set()
    for gid, c in chosen.items():
        g_at = replies[gid].fetched_at
        for rid, r in replies.items():
            if r.endpoint in ("weather", "forecast") and r.lat == c.lat and r.lon == c.lon:
                if g_at <= r.fetched_at <= g_at + timedelta(minutes=10):
                    want.add((gid, rid, r.endpoint))
    got = {(x.geo_request_id, x.request_id, x.endpoint) for x in wp.locate_weather(spark, sf001).collect()}
    assert got == want


def _ts(epoch):
    return datetime.fromtimestamp(epoch, tz=timezone.utc).replace(tzinfo=None)


def test_forecast_flat_matches_python(spark, data):
    want = {}
    for r, b in _replies(spark, data):
        if r.endpoint != "forecast" or not isinstance(b, dict) or not isinstance(b.get("list"), list):
            continue
        city = b.get("city") or {}
        for pos, o in enumerate(b["list"]):
            if not all(_present(o, k) for k in ("main", "wind", "clouds", "dt", "dt_txt", "visibility")):
                continue
            sunrise = (o.get("sys") or {}).get("sunrise") or city.get("sunrise")
            fc = datetime.strptime(o["dt_txt"], "%Y-%m-%d %H:%M:%S")
            want[(r.request_id, pos)] = (
                o["main"].get("temp"),
                (o.get("rain") or {}).get("3h"),
                (o.get("sys") or {}).get("pod"),
                None if sunrise is None else _ts(sunrise).strftime("%H:%M:%S"),
                _ts(o["dt"]).date(),
                fc.date(),
                fc.strftime("%H:%M:%S"),
            )
    got = {
        (x.request_id, x.pos): (
            x.temp_c, x.rain["3h_mm"], x.part_of_day, x.sunrise_time, x.measure_date,
            x.forecasted_date, x.forecasted_time,
        )
        for x in wp.forecast_flat(spark, data).collect()
    }
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert (g[0] is None and w[0] is None) or abs(g[0] - w[0]) < 1e-9, k
        assert g[1:] == w[1:], k


def test_weather_records_reject_incomplete(spark, data):
    want = set()
    for r, b in _replies(spark, data):
        if r.endpoint == "weather" and isinstance(b, dict):
            if all(_present(b, k) for k in ("main", "weather", "wind", "clouds", "dt", "visibility")):
                want.add(r.request_id)
    got = wp.weather_records(spark, data)
    assert {x.request_id for x in got.collect()} == want
    for x in got.collect():
        for cond in x.weather:
            assert cond.icon is None or cond.icon.startswith("https://openweathermap.org/img/wn/")


def test_conditions_have_a_row_per_observation(spark, sf001):
    cond = wp.weather_conditions(spark, sf001)
    obs = wp.forecast_flat(spark, sf001).select("request_id", "pos").unionByName(
        wp.current_flat(spark, sf001).select("request_id", F.lit(0).alias("pos"))
    )
    assert cond.select("request_id", "pos").distinct().count() == obs.count()


def test_conform_renames_and_rejects(spark, sf001):
    good = wp.conform_schema(spark, sf001)
    assert [f.name for f in good.schema["rain"].dataType.fields] == ["mm_1h", "mm_3h"]
    flat = wp.forecast_flat(spark, sf001)
    complete = flat.where(" and ".join(f"{c} is not null" for c in wp.REQUIRED_DATES))
    assert good.count() == complete.count()


def test_weather_load_returns_linked_forecasts_once(spark, sf001):
    out = wp.weather_load(spark, sf001)
    assert out.count() == out.select("request_id", "pos").distinct().count()
    linked = {x.request_id for x in wp.locate_weather(spark, sf001).where("endpoint = 'forecast'").collect()}
    assert {x.request_id for x in out.select("request_id").distinct().collect()} <= linked


def test_pick_and_link_match_reference_sql(spark, data):
    con = duck(data)
    assert_same(wp.pick_candidate(spark, data), con, reference_sql("geocode_pick", candidates="geocode_candidates"))
    assert_same(
        wp.locate_weather(spark, data),
        con,
        reference_sql("weather_links", picked="geocode_pick(candidates=geocode_candidates)"),
    )
