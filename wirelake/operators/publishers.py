"""Publisher domains of hosts, by the public-suffix rules that domains are registered under.

A rule is a domain such as ``uk`` or ``co.uk``; a label ``*`` stands for any one label, and a rule
that starts with ``!`` is an exception, whose suffix lacks its first label. The published list of such
rules can be read with :func:`read_suffix_rules`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.functions.urls import DEFAULT_SUFFIXES, host, title_case_runs


def read_suffix_rules(spark: SparkSession, path: str) -> list[str]:
    """Rules from a text file with one rule a line; blank lines and comments after ``//`` are left out."""
    rule = F.regexp_extract("value", r"^\s*([^\s/]+)", 1)
    return [row[0] for row in spark.read.text(path).select(rule).where(rule != "").collect()]


def _ending(labels: Column, shape: tuple[bool, ...]) -> Column:
    """The last labels of a host, as many as ``shape`` has, with ``*`` where it is true; null for shorter hosts."""
    size = len(shape)
    parts = [F.lit("*") if wild else F.try_element_at(labels, F.lit(i - size)) for i, wild in enumerate(shape)]
    return F.when(F.size(labels) >= size, F.concat_ws(".", *parts))


def host_domains(hosts: DataFrame, rules: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    """The registered domain of each distinct ``host``: ``host``, ``domain`` and ``name``.

    The matching rule with most labels gives the suffix, but an exception beats all others; without a
    match the last label is the suffix. ``domain`` is the suffix with the label before it, ``name``
    that label in title case; both are null for a host that is only a suffix. Hosts are compared in lower case.

    Each host is joined with the rules by its own endings, once for every shape that rules have
    (number of labels and places of ``*``), so the work doesn't grow with the number of rules.
    """
    parsed = {(rule.lstrip("!").lower(), rule.startswith("!")) for rule in rules}
    shapes = {tuple(label == "*" for label in rule.split(".")) for rule, _ in parsed}
    spark = hosts.sparkSession
    table = spark.createDataFrame(sorted(parsed), "ending string, exception boolean")
    distinct = hosts.select(F.lower("host").alias("host")).where("host <> ''").distinct()
    labels = F.split("host", r"\.")
    endings = F.array_compact(F.array(F.lit(None).cast("string"), *(_ending(labels, shape) for shape in sorted(shapes))))
    matches = distinct.select("host", F.explode(endings).alias("ending")).join(table, "ending")
    size = F.size(F.split("ending", r"\."))
    best = matches.groupBy("host").agg(F.max(F.struct("exception", size.alias("labels"))).alias("rule"))
    suffix = F.coalesce(F.col("rule.labels") - F.col("rule.exception").cast("int"), F.lit(1))
    own = F.when(F.size(labels) > suffix, suffix + 1)
    return distinct.join(best, "host", "left").select(
        "host",
        F.when(own.isNotNull(), F.array_join(F.slice(labels, -own, own), ".")).alias("domain"),
        title_case_runs(F.try_element_at(labels, -own)).alias("name"),
    )


def articles_per_publisher(links: DataFrame, rules: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    """Distinct links of every publisher, over all sources and in each.

    ``links`` has ``link`` (a URL) and one boolean column for every source that may deliver it.
    Returns ``domain``, ``name``, ``articles`` and a count per source column. Links without a host, or
    whose host is only a public suffix, are left out.
    """
    sources = [c for c in links.columns if c != "link"]
    seen = links.where(F.col("link").isNotNull()).groupBy("link").agg(*(F.max(c).alias(c) for c in sources))
    hosted = seen.withColumn("host", F.rtrim(host(F.col("link")), F.lit(".")))
    # Links are added up by host first: a host has one domain, and popular ones shrink before the join.
    counts = hosted.groupBy("host").agg(F.count("*").alias("articles"), *(F.count_if(c).alias(c) for c in sources))
    named = counts.join(host_domains(counts, rules), "host").where(F.col("domain").isNotNull())
    return named.groupBy("domain", "name").agg(*(F.sum(c).alias(c) for c in ["articles", *sources]))
