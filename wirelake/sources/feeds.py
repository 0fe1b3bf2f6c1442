"""RSS 2.0 feed polls: one row per channel item, in feed order.

Bodies are parsed JVM-side with ``from_xml`` and a declared item schema (surrounding white
space kept, CDATA taken literally, entities decoded). Only complete documents whose root is
``<rss>`` count; cut bodies and HTML error pages give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirelake.sources.replies import distinct_replies

ITEM_SCHEMA = "title STRING, link STRING, description STRING, pubDate STRING, guid STRING"
FEED_SCHEMA = f"channel STRUCT<item: ARRAY<STRUCT<{ITEM_SCHEMA}>>>"
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}

_BETWEEN = r"(?:\s+|<!--.*?-->|<\?.*?\?>)*+"
_DOCTYPE = r"(?:<!DOCTYPE[^>\[]*(?:\[.*?\]\s*)?>)?"
_RSS_START = rf"(?s)^\x{{FEFF}}?{_BETWEEN}{_DOCTYPE}{_BETWEEN}<rss[\s>]"
_RSS_END = rf"(?s)</rss\s*>{_BETWEEN}$"


def is_rss_document(body: Column) -> Column:
    """True for text that opens with an ``<rss>`` root and ends with its closing tag, whatever
    white space, comments and instructions lie around it (and a document type before it); cut
    bodies and other documents are not feeds."""
    return body.isNotNull() & body.rlike(_RSS_START) & body.rlike(_RSS_END)


def feed_items(replies: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per item of every complete RSS reply (a repeated request id counts once).

    Keyed loads that collapse exact copies themselves pass ``dedupe=False`` to skip the
    shuffle of raw reply bodies.
    """
    cols = replies.select("request_id", "feed_url", "fetched_at", "body")
    good = cols.where(is_rss_document(F.col("body")))
    if dedupe:
        good = distinct_replies(good)
    parsed = good.select(
        "request_id",
        "feed_url",
        "fetched_at",
        F.from_xml(F.regexp_replace("body", r"^[\x{FEFF}\s]+", ""), FEED_SCHEMA, XML_OPTIONS).getField("channel").getField("item").alias("items"),
    )
    return parsed.select(
        "request_id", "feed_url", "fetched_at", F.posexplode("items").alias("pos", "i")
    ).select(
        "request_id",
        "feed_url",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("i.title").alias("title"),
        F.col("i.link").alias("link"),
        F.col("i.description").alias("description"),
        F.col("i.pubDate").alias("pub_date"),
        F.col("i.guid").alias("guid"),
    )
