"""Token totals by source, language and tokenizer, kept up to date by changes alone.

Totals are sums, so a change only has to add or subtract what it changes: a new document counts
plus, a withdrawn one minus, and a revised one minus its old and plus its new text. Each batch of
changes is stored as its own small rollup, and a batch counts once however often it is committed.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.sinks.store import hadoop_fs

#: How the tokenizers stored as .tiktoken files split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


@cache
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def count_changes(changes: DataFrame, tokenizer: str) -> DataFrame:
    """What a batch of changes adds to the totals.

    ``changes`` has ``source``, ``lang``, ``old_text`` and ``new_text``; the old text of a new
    document and the new text of a withdrawn one are null. Rows with both null change nothing. Null
    sources and languages are groups of their own. ``tokenizer`` is the path of a .tiktoken file,
    whose name tells versions apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(tokenizer).encode_ordinary
        for batch in batches:
            old, new = (batch[c].to_pylist() for c in ("old_text", "new_text"))
            tokens = [0 if a == b else len(encode(b or "")) - len(encode(a or "")) for a, b in zip(old, new, strict=True)]
            documents = [(b is not None) - (a is not None) for a, b in zip(old, new, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["source"], batch["lang"], pa.array(documents, pa.int64()), pa.array(tokens, pa.int64())],
                ["source", "lang", "documents", "tokens"],
            )

    counted = changes.select("source", "lang", "old_text", "new_text").mapInArrow(
        run, "source string, lang string, documents long, tokens long"
    )
    version = F.lit(os.path.basename(tokenizer)).alias("tokenizer")
    return counted.groupBy("source", "lang", version).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


class TokenTotals:
    """A folder with one rollup per committed batch.

    A commit writes a new folder below its batch's, which counts once it is complete. If a batch was
    committed twice, even at the same time, all readers take the same one of the two.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _complete(self) -> dict[str, str]:
        """The folder that counts for each batch."""
        fs, root = hadoop_fs(self.spark, self.path)
        done = fs.globStatus(root.suffix("/batch-*/try-*/_SUCCESS")) or []
        tries = sorted(status.getPath().getParent().toString() for status in done)
        return {re.search(r"/batch-([^/]*)/try-[^/]*$", path)[1]: path for path in reversed(tries)}

    def commit(self, batch: str, changes: DataFrame, tokenizer: str) -> bool:
        """Add a batch of changes; False if the batch was committed before, which changes nothing."""
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError("a batch's name may hold letters, digits, '_', '.' and '-'")
        if batch in self._complete():
            return False
        count_changes(changes, tokenizer).write.parquet(f"{self.path}/batch-{batch}/try-{uuid.uuid4().hex}")
        return True

    def read(self) -> DataFrame:
        """``documents`` and ``tokens`` by ``source``, ``lang`` and ``tokenizer``; groups that are empty again are left out."""
        folders = list(self._complete().values())
        stored = self.spark.read.schema(SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], SCHEMA)
        totals = stored.groupBy("source", "lang", "tokenizer").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return totals.where("documents <> 0 or tokens <> 0")
