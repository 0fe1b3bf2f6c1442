"""Quality rules for documents: repetition counts and divergence from the language.

A document is compared with its language as a whole: how its characters spread over classes, and
how often it uses the language's most common words. Both comparisons are Jensen-Shannon distances
(0: same distribution, 1: nothing in common), and both need a text of some length to mean much.
How far is too far follows from the distances of the language's documents: their median and spread.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.llm.words import GAP
from wirelake.sinks.store import materialize

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
#: A word of at most ``SHORT`` letters is common in a language if it makes up this share of its words; at most 200 are.
COMMON = 0.005
SHORT = 6
LEAST_WORDS = 50
#: A distance is too large at so many spreads above the median of its language; a spread counts as ``LEAST_SPREAD`` at least.
MOST_SPREADS = 3
LEAST_SPREAD = 0.004
#: Characters of each class; a last class holds all others, mostly letters.
CLASSES = ("[0-9]", GAP, "[.,;:!?'\"()-]", r"[#*$%&|<>/\\@_=+\[\]{}~^`]")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a run of ``window`` words which the text holds more than once."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda at, i: F.when(i > 0, F.least(at - F.get(starts, i - 1), F.lit(window))).otherwise(window))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeats(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return let(
            placed,
            lambda p: let(
                F.array_sort(
                    F.transform(
                        F.filter(p, lambda x, i: (x["run"] == F.get(p, i - 1)["run"]) | (x["run"] == F.get(p, i + 1)["run"])),
                        lambda x: x["at"],
                    )
                ),
                covered,
            ),
        )

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(window))))

    any_twice = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: let(runs(h), lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), repeats(r)).otherwise(F.lit(0).cast("long"))),
    )
    return F.when(F.size(words) > window, any_twice).otherwise(F.lit(0).cast("long"))


def distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, base 2, of two distributions given as arrays of equal length."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    both = F.zip_with(shares, reference, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(both, F.lit(0.0), lambda total, x: total + x) / 2))


def class_counts(text: Column) -> Column:
    """Characters of the text by class, all others last."""

    found = F.array(*(F.regexp_count(text, F.lit(c)) for c in CLASSES))
    return let(found, lambda n: F.concat(n, F.array(F.length(text) - F.aggregate(n, F.lit(0), lambda t, x: t + x))))


def letters_only(text: Column) -> Column:
    """The text's lower-cased runs of letters, each between two blanks."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", "  ")), F.lit(" "))


def language_references(documents: DataFrame) -> DataFrame:
    """One row per ``language``: ``classes`` (shares of character classes), ``common`` words, ``usage`` (their shares).

    All documents count. A null ``lang`` is a language of its own.
    """
    texts = documents.where("text is not null").select(F.coalesce("lang", F.lit("")).alias("language"), "text")
    counts = texts.select("language", class_counts(F.col("text")).alias("n"))
    sums = [F.sum(F.col("n")[i]) for i in range(len(CLASSES) + 1)]
    classes = counts.groupBy("language").agg(F.array(*sums).alias("n"))
    total = F.greatest(F.lit(1), F.aggregate("n", F.lit(0).cast("long"), lambda t, x: t + x))
    classes = classes.select("language", F.transform("n", lambda x: x / total).alias("classes"))
    words = texts.select("language", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    short = F.when(F.length("word") <= SHORT, F.col("word")).alias("word")
    words = materialize(words.groupBy("language", short).agg(F.count("*").alias("n")), "word-counts")
    totals = words.groupBy("language").agg(F.sum("n").alias("total"))
    common = words.where("word is not null").join(totals, "language").where(F.col("n") >= F.col("total") * COMMON)
    listed = F.array_sort(F.collect_list(F.struct("word", (F.col("n") / F.col("total")).alias("share"))))
    common = common.groupBy("language").agg(listed.alias("w"))
    return classes.join(common, "language", "left").select(
        "language",
        "classes",
        F.coalesce(F.col("w.word"), F.array().cast("array<string>")).alias("common"),
        F.coalesce(F.col("w.share"), F.array().cast("array<double>")).alias("usage"),
    )


def most_distances(measured: DataFrame) -> DataFrame:
    """Per ``language`` the largest usual ``most_class`` and ``most_word`` distance.

    The spread is the median deviation from the median, scaled to a standard deviation, so that
    unusual documents hardly move the limits.
    """
    long_enough = measured.where(F.col("counted.n_words") >= LEAST_WORDS)
    kinds = ("class", "word")
    middles = long_enough.groupBy("language").agg(*(F.percentile_approx(f"{k}_distance", 0.5, 10000).alias(f"{k}_middle") for k in kinds))
    middles = materialize(middles, "middle-distances")
    apart = [F.percentile_approx(F.abs(F.col(f"{k}_distance") - F.col(f"{k}_middle")), 0.5, 10000).alias(k) for k in kinds]
    spreads = long_enough.join(F.broadcast(middles), "language").groupBy("language").agg(*apart)
    limits = [
        (F.col(f"{k}_middle") + MOST_SPREADS * F.greatest(1.4826 * F.col(k), F.lit(LEAST_SPREAD))).alias(f"most_{k}") for k in kinds
    ]
    return materialize(middles.join(spreads, "language").select("language", *limits), "most-distances")


def judge(documents: DataFrame, references: DataFrame) -> DataFrame:
    """Counts, distances and verdict for every document.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``. Returns ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 20
    words, or more than 30% of them in repeated runs), ``class_distance``, ``word_distance`` (null
    if the text has fewer than ``LEAST_WORDS`` words) and ``kept``. A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, f"{GAP}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{GAP[1:]}"))
    counted = let(
        words,
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")),
    )
    usage = let(
        letters_only(text),
        lambda t: let(
            F.greatest(F.lit(1.0), (F.octet_length(t) - F.octet_length(F.replace(t, F.lit(" ")))) / 2),
            lambda n: F.transform(
                "common",
                lambda w: (F.octet_length(t) - F.octet_length(F.replace(t, F.concat(F.lit(" "), w, F.lit(" ")))))
                / (F.octet_length(w) + 2)
                / n,
            ),
        ),
    )
    classes = let(class_counts(text), lambda n: F.transform(n, lambda x: x / F.greatest(F.lit(1), F.length(text))))

    def with_rest(shares: Column) -> Column:
        rest = 1 - F.aggregate(shares, F.lit(0.0), lambda total, x: total + x)
        return F.concat(shares, F.array(F.greatest(F.lit(0.0), rest)))

    long_enough = F.col("counted.n_words") >= LEAST_WORDS
    measured = (
        documents.withColumn("language", F.coalesce("lang", F.lit("")))
        .join(references, "language", "left")
        .select(
            "doc_id",
            "language",
            counted.alias("counted"),
            (F.length(text) - F.regexp_count(text, F.lit(GAP))).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            let(classes, lambda x: distance(x, F.col("classes"))).alias("class_distance"),
            let(usage, lambda x: distance(with_rest(x), with_rest(F.col("usage")))).alias("word_distance"),
        )
    )
    measured = materialize(measured, "measured-documents")
    measured = measured.join(F.broadcast(most_distances(measured)), "language", "left")
    n_words, repeated = F.col("counted.n_words"), F.col("counted.n_repeat_words")
    failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    typical = (F.col("class_distance") <= F.col("most_class")) & (F.col("word_distance") <= F.col("most_word"))
    return measured.select(
        "doc_id",
        n_words.alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        repeated.alias("n_repeat_words"),
        failed.alias("base_failed"),
        F.when(long_enough, F.col("class_distance")).alias("class_distance"),
        F.when(long_enough, F.col("word_distance")).alias("word_distance"),
        (~failed & (~long_enough | F.coalesce(typical, F.lit(True)))).alias("kept"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document, against references made from all of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    return judge(documents, materialize(language_references(documents), "language-references"))
