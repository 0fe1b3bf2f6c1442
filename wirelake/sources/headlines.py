"""Headline search replies: ``{totalArticles, articles[]}`` bodies, one row per article."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelake.sources.quality import opens_json_object
from wirelake.sources.replies import distinct_replies

ARTICLE_FIELDS = "title STRING, description STRING, content STRING, url STRING, image STRING, publishedAt STRING, source STRUCT<name: STRING, url: STRING>"
BODY_SCHEMA = f"totalArticles BIGINT, articles ARRAY<STRUCT<{ARTICLE_FIELDS}>>"


def usable_headline_replies(replies: DataFrame) -> DataFrame:
    """Replies whose body is a complete JSON object holding an ``articles`` array."""
    body = F.col("body")
    parsed = F.try_parse_json(body)
    is_array = F.try_variant_get(parsed, "$.articles", "array<variant>").isNotNull()
    return replies.where(
        body.isNotNull() & opens_json_object(body) & parsed.isNotNull() & F.coalesce(is_array, F.lit(False))
    )


def headline_articles(replies: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per element of ``articles`` with its request columns and array position.

    A repeated request id counts once. Text is kept exactly as decoded from JSON. Keyed
    loads that collapse exact copies themselves pass ``dedupe=False`` to skip the shuffle
    of raw reply bodies.
    """
    cols = replies.select("request_id", "category", "lang", "country", "fetched_at", "body")
    good = usable_headline_replies(cols)
    if dedupe:
        good = distinct_replies(good)
    return good.select(
        "request_id",
        "category",
        "lang",
        "country",
        "fetched_at",
        F.posexplode(F.from_json("body", BODY_SCHEMA).getField("articles")).alias("pos", "a"),
    ).select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        "category",
        "lang",
        "country",
        "fetched_at",
        "a.title",
        "a.description",
        "a.content",
        "a.url",
        "a.image",
        "a.publishedAt",
        F.col("a.source.name").alias("source_name"),
        F.col("a.source.url").alias("source_url"),
    )
