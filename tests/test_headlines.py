"""Headline job: scan against reference SQL, text rules against a Python implementation,
and load properties (keyed on title, last occurrence wins, reruns change nothing)."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
import regex
from pyspark.sql import functions as F

from tests.helpers import assert_same, duck, rows_of
from wirelake.functions.text import sentence_count, sentences, token_count, tokens
from wirelake.plans import headlines as h
from wirelake.plans.sql import reference_sql

TOKEN = regex.compile(r"[\p{L}\p{N}_]+")
SENTENCE = regex.compile(r"[\p{L}\p{N}][^.!?。！？]*")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def test_scan_matches_reference_sql(spark, data):
    assert_same(h.headlines_scan(spark, data), duck(data), reference_sql("headline_articles"))


def test_counts_follow_the_rules(spark, data):
    rows = h.headlines_scan(spark, data).select("request_id", "pos", "title", "description", "content").collect()
    tok = {(r.request_id, r.pos): r for r in h.token_counts(spark, data).collect()}
    sen = {(r.request_id, r.pos): r for r in h.sentence_counts(spark, data).collect()}
    for r in rows:
        k = (r.request_id, r.pos)
        for field in ("title", "description", "content"):
            text = getattr(r, field)
            want_t = None if text is None else len(TOKEN.findall(text))
            want_s = None if text is None else len(SENTENCE.findall(text))
            assert getattr(tok[k], f"{field}NumTokens") == want_t, (k, field)
            assert getattr(sen[k], f"{field}NumSents") == want_s, (k, field)


def test_corpus_rows_match_counts(spark, data):
    toks = h.corpus_tokens(spark, data).groupBy("request_id", "pos").count()
    counts = h.token_counts(spark, data).where(F.col("contentNumTokens") > 0)
    joined = counts.join(toks, ["request_id", "pos"], "left")
    assert joined.where(F.coalesce("count", F.lit(0)) != F.col("contentNumTokens")).count() == 0
    sents = h.corpus_sentences(spark, data).groupBy("request_id", "pos").count()
    scounts = h.sentence_counts(spark, data).where(F.col("contentNumSents") > 0)
    assert scounts.join(sents, ["request_id", "pos"], "left").where(
        F.coalesce("count", F.lit(0)) != F.col("contentNumSents")
    ).count() == 0


def test_text_rules_on_odd_rows(spark):
    # Made-up texts covering contractions, decimals, abbreviations, accents and full-width stops.
    texts = ["don't", "3.5%", "Dr. Lee", "", None, "Café déjà vu!  Ünïcode。次の文！", "...", "a_b c-d"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(
        "t",
        token_count(F.col("t")).alias("nt"),
        sentence_count(F.col("t")).alias("ns"),
        tokens(F.col("t")).alias("tk"),
        sentences(F.col("t")).alias("ss"),
    ).collect()
    for r in out:
        if r.t is None:
            assert r.nt is None and r.ns is None
            continue
        assert r.nt == len(TOKEN.findall(r.t))
        assert r.tk == TOKEN.findall(r.t)
        assert r.ns == len(SENTENCE.findall(r.t))
        assert r.ss == [s.rstrip() for s in SENTENCE.findall(r.t)]
    got = {r.t: (r.nt, r.ns) for r in out}
    assert got["don't"] == (2, 1) and got["3.5%"] == (2, 2) and got["Dr. Lee"] == (2, 2) and got[""] == (0, 0)


def _brute_force_load(spark, data):
    replies = {r.request_id: r.fetched_at for r in spark.read.parquet(f"{data}/headline_replies.parquet").collect()}
    arts = h.headlines_scan(spark, data).collect()
    arts.sort(key=lambda a: (replies[a.request_id], a.request_id, a.pos))
    table, nulls = {}, []
    for a in arts:
        if a.title is None:
            nulls.append((a.request_id, a.pos))
        else:
            table[a.title] = (a.request_id, a.pos)
    return table, nulls


def test_load_keeps_last_occurrence_per_title(spark, data):
    table, nulls = _brute_force_load(spark, data)
    loaded = h.headlines_load(spark, data)
    assert loaded.count() == len(table) + len(nulls)
    scan = h.headlines_scan(spark, data)
    want = {t: k for t, k in table.items()}
    got = loaded.where(F.col("title").isNotNull()).select("title", "url", "description").collect()
    by_key = {(r.request_id, r.pos): r for r in scan.collect()}
    for r in got:
        src = by_key[want[r.title]]
        assert (r.url, r.description) == (src.url, src.description)


def test_load_rerun_changes_nothing(spark, sf001, scratch):
    replies = spark.read.parquet(f"{sf001}/headline_replies.parquet")
    first = rows_of(h.load_headlines(replies, f"{scratch}/a", f"{scratch}/r"))
    again = rows_of(h.load_headlines(replies, f"{scratch}/a", f"{scratch}/r"))
    assert first == again


def test_load_in_any_split_equals_one_load(spark, sf001, scratch):
    replies = spark.read.parquet(f"{sf001}/headline_replies.parquet")
    late = F.col("fetched_at") >= F.lit(datetime(2024, 7, 1, tzinfo=timezone.utc))
    h.load_headlines(replies.where(late), f"{scratch}/s", f"{scratch}/r")
    split = rows_of(h.load_headlines(replies.where(~late), f"{scratch}/s", f"{scratch}/r"))
    whole = rows_of(h.load_headlines(replies, f"{scratch}/w", f"{scratch}/r2"))
    assert split == whole


def test_good_plus_rejected_equals_distinct_input(spark, sf001, scratch):
    from wirelake.sources.headlines import usable_headline_replies

    replies = spark.read.parquet(f"{sf001}/headline_replies.parquet")
    h.load_headlines(replies, f"{scratch}/a", f"{scratch}/rej")
    rejects = spark.read.parquet(f"{scratch}/rej")
    good = usable_headline_replies(replies).select("request_id").distinct()
    assert rejects.join(good, "request_id").count() == 0
    assert rejects.count() + good.count() == replies.select("request_id").distinct().count()
    assert rejects.where(F.col("reason").isNull()).count() == 0


def test_rename_metrics(spark, sf0001):
    out = h.rename_metrics_query(spark, sf0001)
    assert "descNumTokens" in out.columns and "descNumSents" in out.columns
    assert "descriptionNumTokens" not in out.columns


def test_split_published_is_utc(spark, sf001):
    out = h.split_published_query(spark, sf001).where(F.col("publishedAt").isNotNull()).limit(50).collect()
    for r in out:
        ts = r.publishedAt
        assert r.publishedDate == ts.date()
        assert r.publishedTime == ts.strftime("%H:%M:%S")


@pytest.mark.parametrize(
    "query, sql",
    [
        (h.flatten_source_query, "headline_flatten_source"),
        (h.token_counts, "headline_token_counts"),
        (h.sentence_counts, "headline_sentence_counts"),
        (h.corpus_tokens, "headline_corpus_tokens"),
    ],
)
def test_matches_reference_sql(spark, data, query, sql):
    assert_same(query(spark, data), duck(data), reference_sql(sql, articles="headline_articles"))


SHAPED = "headline_shaped(articles=headline_articles)"


def test_load_matches_reference_sql(spark, data):
    con = duck(data)
    assert_same(h.split_published_query(spark, data), con, reference_sql("headline_split_published", shaped=SHAPED))
    assert_same(h.headlines_load(spark, data), con, reference_sql("headline_article_table", shaped=SHAPED))
    assert_same(
        h.rename_metrics_query(spark, data),
        con,
        reference_sql("headline_article_table_short_names", table=f"headline_article_table(shaped={SHAPED})"),
    )
