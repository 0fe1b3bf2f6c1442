"""The shared article table layout and the enrichment every article source goes through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelake.functions.text import with_sentence_counts, with_token_counts
from wirelake.functions.times import utc_date, utc_time

# Columns of the stored article table, in order.
ARTICLE_COLUMNS = [
    "title",
    "description",
    "content",
    "url",
    "image",
    "publishedAt",
    "name",
    "domainName",
    "publishedDate",
    "publishedTime",
    "titleNumSents",
    "descriptionNumSents",
    "contentNumSents",
    "titleNumTokens",
    "descriptionNumTokens",
    "contentNumTokens",
]

# Load order of article rows: the reply's landing time, the request, the array position.
LOAD_ORDER = ["fetched_at", "request_id", "pos"]


def split_published(df: DataFrame, instant_col: str = "publishedAt") -> DataFrame:
    """Add ``publishedDate`` and ``publishedTime`` (UTC, ``HH:mm:ss``) of an instant column."""
    ts = F.col(instant_col)
    return df.withColumns({"publishedDate": utc_date(ts), "publishedTime": utc_time(ts)})


def enrich(df: DataFrame) -> DataFrame:
    """Add sentence and token counts of title, description and content."""
    df = with_sentence_counts(df, "title", "description", "content")
    return with_token_counts(df, "title", "description", "content")


def rename_metrics(df: DataFrame) -> DataFrame:
    """Shorten the description metric names; names absent from ``df`` are ignored."""
    renames = {"descriptionNumTokens": "descNumTokens", "descriptionNumSents": "descNumSents"}
    return df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})
