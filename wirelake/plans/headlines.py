"""Headline search job: replies -> articles -> enriched rows -> article table keyed on title.

``load_headlines`` is the job; the other functions expose each step over a landed
``headline_replies`` table so the steps can be run and checked on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.functions.text import sentences, tokens, with_sentence_counts, with_token_counts
from wirelake.functions.times import parse_iso_instant
from wirelake.operators.sentences import abbreviations, split_sentences
from wirelake.plans.articles import ARTICLE_COLUMNS, LOAD_ORDER, enrich, rename_metrics, split_published
from wirelake.session import prepare, run_dir
from wirelake.sinks.store import KeyedTable, append_new, append_parquet
from wirelake.sources.headlines import headline_articles
from wirelake.sources.quality import json_reply_reason
from wirelake.sources.replies import read_table

REPLIES = "headline_replies"


def flatten_source(articles: DataFrame) -> DataFrame:
    """Replace the nested source with ``name`` and ``domainName`` (the source url)."""
    return articles.withColumnsRenamed({"source_name": "name", "source_url": "domainName"})


def shape_articles(articles: DataFrame) -> DataFrame:
    """Articles in the shared layout with the load-order columns kept alongside."""
    shaped = flatten_source(articles).withColumn("publishedAt", parse_iso_instant(F.col("publishedAt")))
    shaped = enrich(split_published(shaped))
    return shaped.select(*LOAD_ORDER, *ARTICLE_COLUMNS)


def headline_rejects(replies: DataFrame) -> DataFrame:
    """Replies that yield no articles for a reason, one row per request id.

    A reply that does yield articles is loaded, whatever its status, and so never rejected.

    The reason is computed per landed row and only the narrow result is de-duplicated, so
    reply bodies are never shuffled.
    """
    parsed = F.try_parse_json(F.col("body"))
    articles = F.try_variant_get(parsed, "$.articles", "array<variant>")
    reason = json_reply_reason(F.col("status"), F.col("body"), ("errors",), articles.isNotNull())
    return (
        replies.withColumn("reason", reason)
        .where(F.col("reason").isNotNull() & ~F.coalesce(F.size(articles) > 0, F.lit(False)))
        .select("request_id", "fetched_at", "status", "error", "reason")
        .distinct()
    )


def article_table(spark: SparkSession, path: str) -> KeyedTable:
    """The article table at ``path``: the last article of each title by load order."""
    return KeyedTable(spark, path, "title", LOAD_ORDER)


def load_headlines(replies: DataFrame, store_path: str, rejects_path: str) -> DataFrame:
    """Upsert the articles of ``replies`` into the article table at ``store_path``.

    Unusable replies are appended to ``rejects_path`` with a reason. Returns the stored
    table (with its load-order columns). Re-running on the same replies changes nothing.
    """
    append_new(headline_rejects(replies), rejects_path, "request_id")
    # Copies of a reply give identical rows with the same load order, which the upsert's
    # grouping collapses, so the replies are not de-duplicated separately.
    batch = shape_articles(headline_articles(replies, dedupe=False))
    return article_table(replies.sparkSession, store_path).upsert(batch)


# ---- queries over a landed headline_replies table ----------------------------------------


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return headline_articles(read_table(spark, data_dir, REPLIES))


def headlines_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per returned article, keeping request columns and array position."""
    return _articles(spark, data_dir).drop("fetched_at")


def flatten_source_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article with flat publisher ``name`` and ``domainName`` columns."""
    return flatten_source(_articles(spark, data_dir)).select(
        "request_id", "pos", "title", "name", "domainName"
    )


def split_published_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's publish instant with its UTC date and time of day."""
    a = _articles(spark, data_dir).withColumn("publishedAt", parse_iso_instant(F.col("publishedAt")))
    return split_published(a).select("request_id", "pos", "publishedAt", "publishedDate", "publishedTime")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-token counts of title, description and content of each article."""
    a = with_token_counts(_articles(spark, data_dir), "title", "description", "content")
    return a.select("request_id", "pos", "titleNumTokens", "descriptionNumTokens", "contentNumTokens")


def sentence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence counts of title, description and content of each article."""
    a = with_sentence_counts(_articles(spark, data_dir), "title", "description", "content")
    return a.select("request_id", "pos", "titleNumSents", "descriptionNumSents", "contentNumSents")


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's content split into ordered word tokens."""
    a = _articles(spark, data_dir)
    return a.select(
        "request_id", "pos", F.posexplode(tokens(F.col("content"))).alias("token_pos", "token")
    ).withColumn("token_pos", F.col("token_pos").cast("int"))


def corpus_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's content split into ordered sentences."""
    a = _articles(spark, data_dir)
    return a.select(
        "request_id", "pos", F.posexplode(sentences(F.col("content"))).alias("sent_pos", "sentence")
    ).withColumn("sent_pos", F.col("sent_pos").cast("int"))


def learned_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's content split into sentences, with abbreviations learned from all articles.

    The abbreviations are stored under the run's folder, for use on other texts.
    """
    articles = _articles(spark, data_dir).select("request_id", "pos", "content")
    path = f"{run_dir(spark, 'sentences')}/abbreviations"
    append_parquet(abbreviations(articles, "content"), path)
    return split_sentences(articles, "content", ["request_id", "pos"], spark.read.parquet(path))


def headlines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article table after loading every headline reply, keyed on title."""
    prepare(spark)
    out = run_dir(spark, "headlines")
    stored = load_headlines(read_table(spark, data_dir, REPLIES), f"{out}/articles", f"{out}/rejects")
    return stored.select(*ARTICLE_COLUMNS)


def rename_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded article table with shortened description metric names."""
    return rename_metrics(headlines_load(spark, data_dir))


def model_sentence_counts(spark: SparkSession, data_dir: str, split_sentences=None) -> DataFrame:
    """Sentence counts of each article by a caller-supplied sentence model.

    ``split_sentences`` maps a text to its sentences; by default a line-and-terminator
    splitter stands in for a statistical model.
    """
    from wirelake.functions.text import with_model_sentence_counts

    splitter = split_sentences or _default_splitter
    a = with_model_sentence_counts(_articles(spark, data_dir), splitter, "title", "description", "content")
    return a.select("request_id", "pos", "titleNumSents", "descriptionNumSents", "contentNumSents")


def _default_splitter(text: str):
    import re

    return [s for s in re.split(r"(?<=[.!?。！？])\s+|\n+", text) if s.strip()]
