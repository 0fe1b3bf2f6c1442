"""Alignment of two tokenizers over the same texts.

Both tokenizers spell out the same bytes, so their tokens can be compared by where they end. Mostly
one token of each covers the same bytes, over long stretches: there the end positions are equal at a
fixed shift between the two token numbers, and whole stretches are skipped by comparing runs of
doubling length. Where the ends differ, tokens are walked one by one up to the next common end, which
sets the new shift.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wirelake.llm.tokens import ByteTokenizer, PieceTokenizer, byte_slices, expand, tokenizer_path
from wirelake.sinks.store import materialize

PAIR = 1 << 32
BLOCK_BYTES = 1 << 20
SHORT_RUN = 16
_ALIGNED = "block long, doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"


def irregular_groups(a: list[int], b: list[int]) -> list[int]:
    """Where two lists of end positions, both rising to the same last one, are not one to one.

    Every such group gives four numbers: where it begins in ``a`` and in ``b``, and where it ends there.
    """
    groups: list[int] = []
    n, a, b = len(a), [*a, -1], [*b, -2]  # the last ones are never equal
    i = j = 0
    while True:
        near = i + SHORT_RUN  # short runs are quicker to walk
        while a[i] == b[j] and i < near:
            i, j = i + 1, j + 1
        if i == near:
            width = SHORT_RUN
            while a[i : i + width] == b[j : j + width]:
                i, j, width = i + width, j + width, 2 * width
            while width > 1:
                width //= 2
                if a[i : i + width] == b[j : j + width]:
                    i, j = i + width, j + width
        if i >= n:
            return groups
        begin_a, begin_b, end_a, end_b = i, j, a[i], b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = a[i]
            else:
                j += 1
                end_b = b[j]
        i, j = i + 1, j + 1
        groups += (begin_a, begin_b, i, j)


def _inner(begins: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Of ``n`` tokens, which lie outside the groups with these bounds, and which end a group or lie outside."""
    regular, closing = np.ones(n, bool), np.ones(n, bool)
    regular[expand(begins, ends - begins)] = False
    closing[expand(begins, ends - begins - 1)] = False
    return regular, closing


def _same_texts(spelled: list[tuple[np.ndarray, np.ndarray]], data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For every text, whether all tokenizers spell it exactly, given their bytes and where each text ends in them."""
    same = np.ones(len(bounds) - 1, bool)
    for text, at in spelled:
        if not np.array_equal(text, data):
            same &= [
                np.array_equal(text[a:b], data[c:d]) for a, b, c, d in zip(at, at[1:], bounds, bounds[1:], strict=False)
            ]
    return same


def _without(ids: np.ndarray, at: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the texts in ``kept``; the others have none."""
    lengths = np.diff(at)
    return ids[np.repeat(kept, lengths)], np.concatenate(([0], np.cumsum(lengths * kept)))


def aligned_tokens(documents: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) over a blank and each text.

    Per row: ``doc_id``; ``n_a`` and ``n_b``, the tokens; ``n_groups``, the smallest spans where tokens
    of both end; ``groups``, their ids as ``a1,a2|b1;a3|b2,b3``; ``pairs``, the distinct id pairs of
    overlapping tokens as ``a * PAIR + b``; and ``times``, how often each occurs. ``block`` tells rows
    that were read together, about ``BLOCK_BYTES`` of text. Texts that are null or empty, or whose
    tokens don't spell them exactly (one that holds the marker U+2581), have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = ByteTokenizer.of(byte_tokenizer), PieceTokenizer.of(piece_model)
        written = pa.array([f"{i}{mark}" for i in range(max(len(first.token_bytes), len(second.token_bytes))) for mark in ",|;"])
        block = TaskContext.get().partitionId() * PAIR
        for batch in batches:
            for row, data, bounds in byte_slices(batch["spaced"], BLOCK_BYTES):
                (ids_a, at_a), (ids_b, at_b) = (t.encode(data, bounds) for t in (first, second))
                (text_a, ends_a), (text_b, ends_b) = first.spell(ids_a), second.spell(ids_b)
                starts = [np.concatenate(([0], ends))[at] for ends, at in ((ends_a, at_a), (ends_b, at_b))]
                same = _same_texts([(text_a, starts[0]), (text_b, starts[1])], data, bounds)
                if not same.all():
                    (ids_a, at_a), (ids_b, at_b) = _without(ids_a, at_a, same), _without(ids_b, at_b, same)
                    ends_a, ends_b = first.spell(ids_a)[1], second.spell(ids_b)[1]
                groups = irregular_groups(ends_a.tolist(), ends_b.tolist())
                begin_a, begin_b, end_a, end_b = np.fromiter(groups, np.int64, len(groups)).reshape(-1, 4).T
                regular_a, closing_a = _inner(begin_a, end_a, len(ids_a))
                regular_b, closing_b = _inner(begin_b, end_b, len(ids_b))

                # ids in the order of the written groups: those of A, then those of B, group by group
                group_ends_a, group_ends_b = (np.flatnonzero(c) + 1 for c in (closing_a, closing_b))
                before_b = np.concatenate(([0], group_ends_b))[np.cumsum(closing_a) - closing_a]
                through_a = group_ends_a[np.cumsum(closing_b) - closing_b]
                codes = np.empty(len(ids_a) + len(ids_b), np.int64)
                codes[np.arange(len(ids_a)) + before_b] = ids_a * 3 + closing_a
                codes[np.arange(len(ids_b)) + through_a] = ids_b * 3 + 2 * closing_b
                text = written.take(pa.array(codes))
                places = np.frombuffer(text.buffers()[1], np.int32)[at_a + at_b] if len(text) else np.zeros(len(at_a), np.int32)
                joined = (text.buffers()[2] or b"") if len(text) else b""
                spelled = [bytes(joined[a : max(a, b - 1)]) for a, b in zip(places.tolist(), places[1:].tolist(), strict=False)]

                # in irregular groups, a token overlaps the one that covers its end; common ends count once
                mixed_a, mixed_b = np.flatnonzero(~regular_a), np.flatnonzero(~regular_b & ~closing_b)
                link_a = np.concatenate([np.flatnonzero(regular_a), mixed_a, np.searchsorted(ends_a, ends_b[mixed_b])])
                link_b = np.concatenate([np.flatnonzero(regular_b), np.searchsorted(ends_b, ends_a[mixed_a]), mixed_b])
                linked = pa.array(ids_a[link_a] * np.int64(PAIR) + ids_b[link_b]).dictionary_encode()
                pairs = linked.dictionary.to_numpy()
                owner = np.repeat(np.arange(len(same)), np.diff(at_a))[link_a]
                held, times = np.unique(owner * len(pairs) + linked.indices.to_numpy(), return_counts=True)
                lists = np.searchsorted(held, np.arange(len(at_a)) * len(pairs)).astype(np.int32)
                n_groups = np.diff(np.concatenate(([0], np.cumsum(closing_a)))[at_a])
                columns = [
                    np.full(len(same), block), batch["doc_id"].slice(row, len(same)), np.diff(at_a), np.diff(at_b), n_groups,
                    pa.array(spelled, pa.binary()).cast(pa.string()),
                    *(pa.ListArray.from_arrays(lists, pa.array(v)) for v in (pairs[held % max(len(pairs), 1)], times)),
                ]
                names = ["block", "doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)
                block += 1

    spaced = F.when(F.length("text") > 0, F.concat(F.lit(" "), F.col("text")))
    return documents.select(F.col("doc_id").cast("long"), spaced.alias("spaced")).mapInArrow(run, _ALIGNED)


def link_support(aligned: DataFrame) -> DataFrame:
    """How well the links of each row of :func:`aligned_tokens` are supported by the whole corpus.

    A pair's count is the number of rows that hold it. Replaces the columns on pairs and blocks by
    ``n_links``, ``n_best`` (links whose count is the highest of their A id, ties included) and
    ``count_sum`` (over all links). ``aligned`` is read twice, so it should be a stored table. Every pair
    is sent once per block of rows, not once per row, so very common pairs stay small.
    """
    held = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n"))
    held = materialize(held, "block-pairs")
    counts = held.groupBy("pair").agg(F.sum("n").alias("count"))
    a_id = F.expr(f"pair div {PAIR}L")
    best = counts.groupBy(a_id.alias("a")).agg(F.max("count").alias("most"))
    rated = counts.withColumn("a", a_id).join(best, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    wanted = held.select("block", "pair").join(rated, "pair")
    others = [c for c in aligned.columns if c not in ("block", "pairs", "times")]

    def run(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pairs, times = (rows[c].combine_chunks().flatten().to_numpy() for c in ("pairs", "times"))
        bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(rows["pairs"]).to_numpy())))
        place = np.searchsorted(known["pair"].to_numpy(), pairs)
        values = [times, *(known[c].to_numpy().astype(np.int64)[place] * times for c in ("best", "count"))]
        sums = [np.diff(np.concatenate(([0], np.cumsum(v)))[bounds]) for v in values]
        return pa.table([*(rows[c] for c in others), *sums], [*others, *added])

    added = ["n_links", "n_best", "count_sum"]
    schema = StructType([aligned.schema[c] for c in others] + [StructField(c, LongType()) for c in added])
    return aligned.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(run, schema)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how two public tokenizers align and how common its token pairs are."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = aligned_tokens(documents, tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return link_support(materialize(aligned, "aligned")).select(*columns)
