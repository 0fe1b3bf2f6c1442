"""Feed jobs checked against independent Python parsers and by load properties."""

from __future__ import annotations

import json
import os
import re
import xml.etree.ElementTree as ET
from datetime import timezone
from email.utils import parsedate_tz, mktime_tz
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from wirelake.functions.times import iso_text, parse_rfc822
from wirelake.functions.urls import publisher_name
from wirelake.plans import feeds as fd


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def _et_items(spark, data):
    out = {}
    seen = set()
    for r in spark.read.parquet(f"{data}/feed_replies.parquet").collect():
        if r.request_id in seen or r.body is None:
            continue
        try:
            root = ET.fromstring(r.body.encode())
        except ET.ParseError:
            continue
        if root.tag != "rss" or root.find("channel") is None:
            continue
        seen.add(r.request_id)
        for pos, item in enumerate(root.find("channel").findall("item")):
            def text(tag):
                e = item.find(tag)
                return None if e is None else (e.text or "")
            out[(r.request_id, pos)] = tuple(text(t) for t in ("title", "link", "description", "pubDate", "guid"))
    return out


def test_rss_scan_matches_element_tree(spark, data):
    want = _et_items(spark, data)
    got = {
        (r.request_id, r.pos): (r.title, r.link, r.description, r.pub_date, r.guid)
        for r in fd.rss_scan(spark, data).collect()
    }
    assert got.keys() == want.keys()
    for k in want:
        assert tuple(x or "" for x in got[k]) == tuple(x or "" for x in want[k]), k


def test_normalize_timestamps_matches_email_utils(spark, data):
    for r in fd.normalize_timestamps(spark, data).collect():
        parsed = parsedate_tz(r.pub_date)
        well_formed = re.fullmatch(
            r"(?:[A-Za-z]{3}, )?\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} (GMT|UT|Z|[ECP][SD]T|[+-]\d{4})", r.pub_date
        )
        if parsed is None or not well_formed:
            assert r.ts is None, r.pub_date
        else:
            assert r.ts.replace(tzinfo=timezone.utc).timestamp() == mktime_tz(parsed), r.pub_date


def test_rfc822_forms(spark):
    # Made-up date texts: fixed zone names, numeric offsets crossing midnight, one-digit days.
    texts = [
        "Wed, 27 Sep 2023 14:05:00 GMT",
        "Sun, 31 Mar 2024 22:30:00 -0400",
        "Sat, 2 Mar 2024 01:00:00 +0530",
        "Mon, 15 Jul 2024 12:00:00 EST",
        "Mon, 15 Jul 2024 12:00:00 EDT",
        "15 Jul 2024 12:00:00 PST",
        "garbage",
        "Mon, 31 Feb 2024 12:00:00 GMT",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(iso_text(parse_rfc822(F.col("t"))).alias("x")).collect()]
    assert got == [
        "2023-09-27T14:05:00+00:00",
        "2024-04-01T02:30:00+00:00",
        "2024-03-01T19:30:00+00:00",
        "2024-07-15T17:00:00+00:00",
        "2024-07-15T16:00:00+00:00",
        None,  # no weekday
        None,
        None,
    ]


def _py_publisher(link):
    parts = urlsplit(link)
    if not parts.scheme or not parts.netloc:
        return None, None
    authority = parts.netloc.rsplit("@", 1)[-1]
    host = (parts.hostname or "").lower()
    name = None
    for suffix in sorted(("test", "co.test", "com.test"), key=len, reverse=True):
        if host.endswith("." + suffix):
            label = host[: -len(suffix) - 1].rsplit(".", 1)[-1]
            name = re.sub(r"[^\W\d_]+", lambda m: m.group(0).capitalize(), label.lower())
            break
    return authority, name


def test_publisher_matches_python(spark, data):
    for r in fd.publisher_from_url(spark, data).collect():
        assert (r.domainName, r.name) == _py_publisher(r.link), r.link


def test_publisher_title_case(spark):
    # Made-up links: digits before letters, hyphens, mixed case, ports, user info, co.test.
    links = [
        "https://www.9rivers.test:8080/a",
        "http://brightfield-daily.com.test/x",
        "https://user:pw@News.MarlowGazette.CO.test/y",
        "no-scheme.test/path",
    ]
    df = spark.createDataFrame([(x,) for x in links], "l string")
    got = [r.n for r in df.select(publisher_name(F.col("l")).alias("n")).collect()]
    assert got == ["9Rivers", "Brightfield-Daily", "Marlowgazette", None]


def test_record_keys_are_unique_and_padded(spark, sf001):
    keys = fd.record_keys(spark, sf001)
    assert keys.count() == keys.select("key").distinct().count()
    for r in keys.collect():
        assert re.fullmatch(r"teblr_\d{14}_\d{2,}", r.key)
        assert int(r.key.rsplit("_", 1)[1]) == r.pos


def test_kv_write_keeps_last_record_per_link(spark, data):
    replies = {r.request_id: r.fetched_at for r in spark.read.parquet(f"{data}/feed_replies.parquet").collect()}
    items = fd.rss_scan(spark, data).collect()
    items.sort(key=lambda i: (replies[i.request_id], i.request_id, i.pos))
    want = {}
    for i in items:
        if i.link is not None:
            want[i.link] = {m: getattr(i, m) for m in fd.KV_RECORD_MEMBERS}
    got = {r.key: json.loads(r.value) for r in fd.kv_write(spark, data).collect()}
    assert got == want


def test_table_upsert_and_append(spark, sf001):
    arts = fd.rss_articles(spark, sf001)
    appended = fd.table_append(spark, sf001)
    assert appended.count() == arts.count()
    up = fd.table_upsert(spark, sf001)
    assert up.where(F.col("url").isNotNull()).count() == arts.where(F.col("url").isNotNull()).select("url").distinct().count()


def test_temporal_to_iso(spark, sf001):
    out = fd.temporal_to_iso_query(spark, sf001).where(F.col("publishedAt").isNotNull()).collect()
    assert out
    for r in out:
        assert re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{6})?\+00:00", r.publishedAt)
        assert r.publishedAt.startswith(r.publishedDate) and r.publishedAt[11:19] == r.publishedTime


def test_rss_kv_values_render_temporals(spark, sf001):
    for r in fd.rss_kv_load(spark, sf001).collect():
        v = json.loads(r.value)
        assert len(v) == 16 and "publishedAt" in v
        if v["publishedAt"] is not None:
            assert v["publishedAt"].endswith("+00:00")
