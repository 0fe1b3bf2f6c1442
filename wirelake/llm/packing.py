"""Best-fit packing of tokenised documents, planned on a histogram of lengths.

Which documents share a sequence depends only on how long they are. So the packing is planned on
the count of pieces of each length, at most as many numbers as a sequence has tokens, and the
pieces then take the planned slots by joining on their rank within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wirelake.llm.tokens import WordTokenizer, byte_slices, tokenizer_path
from wirelake.sinks.store import materialize

RANKED_TOGETHER = 1_000
_SLOTS = "length int, first_rank long, ranks long, sequence long, used int, fit int"


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts: where the pieces of every length go.

    Each slot ``(length, first_rank, ranks, sequence, used, fit)`` places ``ranks`` pieces of a
    length, ``fit`` to a sequence, into consecutive sequences from ``sequence`` on, behind ``used``
    tokens. Sequences with equal room are handled as one run, and a length splits at most one run
    and opens one, so runs number at most about two per length.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, how many)
    slots, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = next((r for r in range(length, capacity) if room.get(r)), capacity)
            fit = free // length
            if free < capacity:
                first, run = room[free].pop()
            else:
                first, run = opened, -(-left // fit)
                opened += run
            put = min(left, run * fit)
            full, over = divmod(put, fit)
            slots.append((length, rank, put, first, capacity - free, fit))
            for rest, start, size in (
                (free - fit * length, first, full),
                (free - over * length, first + full, int(over > 0)),
                (free, first + full + (over > 0), run - full - (over > 0)),
            ):
                if size and rest:
                    room.setdefault(rest, []).append((start, size))
            rank, left = rank + put, left - put
    return slots


def assign_slots(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity`` and a ``draw``.

    ``pieces`` is read more than once, so it should be a stored table. Rows of one length are
    ranked in groups of about ``RANKED_TOGETHER`` by ``draw``, so a very frequent length is
    spread over many tasks.
    """
    counted = pieces.groupBy("length").agg(F.count("*").alias("n"))
    slots = plan_slots({row["length"]: row["n"] for row in counted.collect()}, capacity)
    groups = F.broadcast(counted.select("length", F.ceil(F.col("n") / RANKED_TOGETHER).alias("groups")))
    grouped = pieces.join(groups, "length").withColumn("group", F.pmod("draw", "groups"))
    sizes = materialize(grouped.groupBy("length", "group").agg(F.count("*").alias("n")), "packing-groups")
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "group").orderBy("draw", *(c for c in pieces.columns if c != "draw"))
    ranked = grouped.withColumn("rank", F.row_number().over(order)).join(sizes, ["length", "group"])
    ranked = ranked.withColumn("rank", F.col("rank") - 1 + F.col("before"))
    plan = pieces.sparkSession.createDataFrame(slots, _SLOTS).withColumnRenamed("length", "slot_length")
    nth = F.col("rank") - F.col("first_rank")
    fits = (F.col("length") == F.col("slot_length")) & (nth >= 0) & (nth < F.col("ranks"))
    return ranked.join(F.broadcast(plan), fits).select(
        *pieces.columns,
        (F.col("sequence") + F.expr("(rank - first_rank) div fit")).alias("sequence_id"),
        (F.col("used") + nth % F.col("fit") * F.col("length")).cast("long").alias("offset"),
    )


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Cut every tokenised document, closed by ``end_id``, into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, the checksum of the
    piece's ids as little-endian 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer.of(tokenizer)
        for batch in batches:
            for row, data, bounds in byte_slices(batch["text"]):
                ids, ends = encoder.encode(data, bounds)
                rows = []
                for name, a, b in zip(batch["doc_id"][row : row + len(ends) - 1].to_pylist(), ends, ends[1:], strict=False):
                    own = np.append(ids[a:b], end_id).astype("<u4")
                    for start in range(0, len(own), capacity):
                        cut = own[start : start + capacity]
                        rows.append((name, start // capacity, start, len(cut), zlib.crc32(cut.tobytes())))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], _PIECES)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, ", ".join(f"{c} long" for c in _PIECES)
    )


_PIECES = ["doc_id", "piece", "start", "length", "ids_crc32"]


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; a null text counts as empty and still takes one
    token, ``end_id``. Only documents longer than a sequence are cut. Rows with the same id are
    packed one by one. Returns the pieces of :func:`token_pieces` with their ``sequence_id`` and
    their ``offset`` there; a sequence has no gaps.
    """
    pieces = token_pieces(documents, tokenizer, capacity, end_id)
    pieces = materialize(pieces.withColumn("draw", F.xxhash64("doc_id", "piece")), "token-pieces")
    return assign_slots(pieces, capacity).drop("draw")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(documents, tokenizer_path("word_bpe_49k.json"))
