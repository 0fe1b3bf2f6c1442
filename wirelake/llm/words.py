"""Words of a text, in SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than space, tab and line breaks; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words_between(text: Column, start: Column, stop: Column) -> Column:
    """The part of ``text`` from its word number ``start`` up to before ``stop``, spacing kept."""
    pieces = F.split(F.regexp_replace(text, f"^{GAP}+", ""), f"(?<={GAP})(?!{GAP})")
    return F.array_join(F.slice(pieces, (start + 1).cast("int"), (stop - start).cast("int")), "")
