"""Sentences by abbreviations that are learned from the texts themselves.

A full stop after "Dr" ends no sentence. Which words are like that shows in how they are used: an
abbreviation is nearly always followed by a stop. Learning counts every word with and without one;
splitting cuts texts at all end marks and joins the parts behind an abbreviation again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_WORD = r"\p{L}+(?:\.(?![.!?]))?"  # with the stop right after it, unless more end marks follow
# Behind end marks: ASCII ones need white space after them, full-width ones don't.
_ENDS = r"(?U)(?<=[.!?])(?=\s)|(?<=[。！？])(?![。！？])"
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def abbreviations(texts: DataFrame, text: str, least: int = 5, share: float = 0.9) -> DataFrame:
    """Words that a single stop follows nearly always: ``word``, ``occurrences`` and ``before_stop``.

    A word counts as an abbreviation if it occurs at least ``least`` times, in any case, and at least
    ``share`` of these stand right before a stop. Equal texts are read once, so repeating one changes
    nothing. The result is a plain table: store it to split other texts with it.
    """
    found = texts.select(text).where(F.col(text).isNotNull()).distinct()
    found = found.select(F.explode(F.regexp_extract_all(text, F.lit(_WORD), 0)).alias("found"))
    stopped = F.col("found").endswith(".")
    words = found.select(F.lower(F.rtrim("found", F.lit("."))).alias("word"), stopped.cast("long").alias("stopped"))
    counted = words.groupBy("word").agg(F.count("*").alias("occurrences"), F.sum("stopped").alias("before_stop"))
    return counted.where((F.col("occurrences") >= least) & (F.col("before_stop") >= share * F.col("occurrences")))


def split_sentences(texts: DataFrame, text: str, keys: Sequence[str], known: DataFrame) -> DataFrame:
    """One row per sentence of column ``text``: ``keys``, ``sent_pos`` (from 0) and ``sentence``.

    ``keys`` tell the rows of ``texts`` apart. A sentence keeps its end marks and loses outer white
    space; empty ones are left out. ``known`` is a table of abbreviations with a column ``word``. Null
    texts give no rows.
    """
    parts = texts.select(*keys, F.posexplode(F.split(text, _ENDS)).alias("part_no", "part"))
    last_word = F.lower(F.regexp_extract("part", r"(\p{L}+)\.$", 1))
    words = known.select(F.col("word").alias("last_word"), F.lit(True).alias("abbreviated")).distinct()
    parts = parts.withColumn("last_word", F.nullif(last_word, F.lit(""))).join(words, "last_word", "left")
    earlier = Window.partitionBy(*keys).orderBy("part_no").rowsBetween(Window.unboundedPreceding, -1)
    ended = F.coalesce(F.count_if(F.col("abbreviated").isNull()).over(earlier), F.lit(0))
    sentences = parts.withColumn("number", ended).groupBy(*keys, "number").agg(_joined("part_no", "part").alias("sentence"))
    in_order = Window.partitionBy(*keys).orderBy("number")
    return sentences.where("sentence <> ''").select(
        *keys, (F.row_number().over(in_order) - 1).cast("int").alias("sent_pos"), "sentence"
    )


def _joined(order: str, part: str) -> Column:
    ordered = F.array_sort(F.collect_list(F.struct(order, part)))
    return F.regexp_replace(F.array_join(F.transform(ordered, lambda p: p[part]), ""), _OUTER_SPACE, "")
