"""Importance resampling: draw the documents whose n-grams look most like those of a target set.

All runs of one to three words are counted in hashed buckets, over the whole corpus and over the
target texts. A bucket's gain is how much more likely the target makes it; a document's weight is
the sum over its n-grams. Seeded Gumbel noise on the weights turns the highest scores into a draw
without replacement.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wirelake.sinks.store import materialize

BUCKETS = 10_000
TEXTS_BYTES = 1 << 20
_WORD_BYTES = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
_PLAIN = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())
_WORDS = re.compile(rb" [^ ]+")


def ngram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of one to three words, the text it lies in, and the words of each text.

    The texts are joined with blanks as separators and searched for words in one pass. Where a word
    begins tells its text; runs that reach into the next text are left out. A run's bucket is the
    checksum of its words, joined by one blank, modulo ``BUCKETS``.
    """
    joined = b" " + b" ".join(text.translate(_PLAIN) for text in texts)
    spaced = _WORDS.findall(joined)
    blank = np.frombuffer(joined, np.uint8) == 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    inside = np.searchsorted(begins, starts, "right") - 1
    runs = [crc32(word[1:]) for word in spaced]
    buckets, owners = [], []
    for size in (1, 2, 3):
        whole = inside[: len(runs)] == inside[size - 1 :]
        buckets.append(np.fromiter(runs, np.int64, len(runs))[whole] % BUCKETS)
        owners.append(inside[: len(runs)][whole])
        runs = list(map(crc32, spaced[size:], runs))  # a checksum goes on where the shorter run's ended
    return np.concatenate(buckets), np.concatenate(owners), np.bincount(inside, minlength=len(texts))


def _text_groups(texts: pa.Array) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts.cast(pa.large_binary()):
        group.append(text.as_py() or b"")
        size += len(group[-1])
        if size >= TEXTS_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many n-grams of all rows fall into each bucket; each task sends one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for group in _text_groups(batch["text"]):
                total += np.bincount(ngram_buckets(group)[0], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counted = texts.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # BUCKETS rows at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, each count raised by one."""
    whole, other = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * other))) for s, t in pairs], np.int64)


def importance_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_features`` (its n-grams, repeats counted) and ``weight``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for group in _text_groups(batch["text"]):
                buckets, owners, words = ngram_buckets(group)
                features = np.bincount(owners, minlength=len(group))
                weight = np.bincount(owners, gains[buckets], len(group)).astype(np.int64)
                columns = [batch["doc_id"].slice(row, len(group)), *map(pa.array, (words, features, weight))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])
                row += len(group)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """Thousandths of Gumbel noise, fixed by ``seed`` and ``doc_id``."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))


def ranked(rows: DataFrame, first: list[Column], within: str = "place") -> DataFrame:
    """Add each row's place (1, 2, 3, ...) in the order ``first``, without sorting all rows in one task.

    Rows are dealt into ranges of that order; a range's rows are numbered behind all rows before it.
    ``rows`` is read twice, so it should be a stored table.
    """
    ranges = rows.repartitionByRange(*first).withColumn("range", F.spark_partition_id())
    ranges = materialize(ranges, "ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"))
    before = sizes.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = ranges.withColumn(within, F.row_number().over(Window.partitionBy("range").orderBy(*first)))
    numbered = numbered.join(F.broadcast(before), "range")
    return numbered.select(*rows.columns, (F.col(within) + F.col("before")).alias(within))


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, by likeness to the ``target`` texts.

    ``documents`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns don't matter.
    Returns one row per row: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which is null
    for those not drawn. Null and empty texts have no n-grams and weigh 0. Equal scores go to the
    smaller ``doc_id``; repeated rows count and are ranked each. Without target texts all weights follow from the
    corpus alone. Texts are read whole, whatever their length.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    weighed = importance_weights(documents, gains).withColumn("fit", F.col("n_words") >= least_words)
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(seed)).drop("n_words")
    placed = ranked(materialize(scored, "importance"), [F.desc("fit"), F.desc("score"), F.asc("doc_id")])
    drawn = placed.agg(F.floor(F.count_if("fit") * percent / 100).alias("drawn"))
    rank = F.when(F.col("fit") & (F.col("place") <= F.col("drawn")), F.col("place")).cast("long")
    return placed.join(F.broadcast(drawn)).select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of all documents whose n-grams are most like those of the benchmark texts."""
    documents, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(documents, target)
