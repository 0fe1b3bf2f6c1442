"""Word tokens and sentences by fixed rules, as JVM-side regular expressions.

A token is a maximal run of Unicode letters, Unicode digits and underscore, so
punctuation, symbols and white space separate tokens and never count. A sentence is a
maximal stretch that starts at a letter or digit and runs up to, not including, the next
terminator (. ! ? and their full-width forms) or the end of the text; abbreviations and
decimals therefore split sentences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word token: a run of Unicode letters, digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
# With punctuation kept, every other non-space character is a token of its own.
TOKEN_WITH_PUNCT_PATTERN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]"
# A sentence: from a letter or digit up to the next . ! ? 。 ！ ？ (exclusive).
SENTENCE_PATTERN = r"[\p{L}\p{N}][^.!?。！？]*"


def token_count(text: Column) -> Column:
    """Number of word tokens; null text gives null and empty text 0."""
    return F.regexp_count(text, F.lit(TOKEN_PATTERN)).cast("bigint")


def sentence_count(text: Column) -> Column:
    """Number of sentences by the fixed rule; null text gives null."""
    return F.regexp_count(text, F.lit(SENTENCE_PATTERN)).cast("bigint")


def tokens(text: Column, remove_punctuation: bool = True) -> Column:
    """Ordered array of tokens in ``text`` (null text gives null)."""
    pattern = TOKEN_PATTERN if remove_punctuation else TOKEN_WITH_PUNCT_PATTERN
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def sentences(text: Column) -> Column:
    """Ordered array of sentences, each with trailing white space removed."""
    raw = F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0)
    return F.transform(raw, lambda s: F.regexp_replace(s, r"(?U)\s+$", ""))


def with_token_counts(df: DataFrame, *cols: str) -> DataFrame:
    """Add ``{col}NumTokens`` for each named text column."""
    return df.withColumns({f"{c}NumTokens": token_count(F.col(c)) for c in cols})


def with_sentence_counts(df: DataFrame, *cols: str) -> DataFrame:
    """Add ``{col}NumSents`` for each named text column by the fixed rule."""
    return df.withColumns({f"{c}NumSents": sentence_count(F.col(c)) for c in cols})


def with_model_sentence_counts(
    df: DataFrame,
    split_sentences: Callable[[str], Iterable[str]],
    *cols: str,
) -> DataFrame:
    """Add ``{col}NumSents`` using a caller-supplied sentence splitter.

    ``split_sentences`` is any picklable callable (for example a statistical sentence
    model's segmenter) that maps one text to its sentences. It runs inside an
    Arrow-batched pandas UDF on the executors; null text gives null.
    """
    @F.pandas_udf("bigint")
    def count_with_model(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda t: None if t is None else sum(1 for _ in split_sentences(t))
        ).astype("Int64")

    return df.withColumns({f"{c}NumSents": count_with_model(F.col(c)) for c in cols})
