"""Documents whose word n-gram sets are similar, found by a prefix-tree join.

1. Every text becomes its set of distinct word n-grams and emits keys that similar sets are
   bound to share (:mod:`wirelake.llm.set_parts`).
2. Sets that meet under a key, and whose sizes and coarse histograms allow the similarity, are
   gathered into blocks. Large groups are first parted by finer histograms; what stays large is
   split into pairs of cells of bounded size.
3. Within a block the sets are stored in a prefix tree under one common order. A walk down the
   tree keeps each probe's overlap with the path, so sets with a common beginning share that
   work, and leaves a subtree once the lengths that remain cannot reach the similarity.

Only links that join two groups leave a block, never all pairs of a group of copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wirelake.llm.grams import mix, shingle_sets
from wirelake.llm.graph import components
from wirelake.llm.joins import sent_if_small
from wirelake.llm.set_parts import PartKeys
from wirelake.sinks.store import materialize

BINS = 64
SMALL_KEY = 32
CELL = 100
FINE_BINS = 1024  # in 64 bins, large unlike sets of one size look alike
SHAPE_CELL = 500  # cells of fine histograms, which are far smaller than long texts


def ngram_groups(
    documents: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    spare: float = 0.25,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The group of similar documents that each document belongs to.

    Two documents are linked when the Jaccard similarity of their sets of distinct ``words``-word
    n-grams is at least ``similarity``; linked documents, directly or through others, form a
    group. Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id`` (smallest id of the group). A shorter text counts as one n-gram; a null text
    or one without words has an empty set and stays alone. Exact copies and repeated rows fall
    into one group. Other columns are ignored. ``spare`` adds keys so that crowded ones can be left
    out; it changes the cost, not the result.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sets = materialize(texts.mapInArrow(_describe(words, similarity, spare), _DESCRIBED), "ngram-sets")
    groups = components(_links(texts, _blocks(_candidates(sets, similarity), sets, texts, words, similarity), words, similarity))
    labelled = (
        sets.select("doc_id", "n_shingles", "signature")
        .join(groups.select(F.col("node").alias("signature"), "component"), "signature", "left")
        .select(
            "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "signature")).alias("group")
        )
    )
    shared = labelled.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    return labelled.join(materialize(shared.where("n > 1").drop("n"), "ngram-groups"), "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


_DESCRIBED = "doc_id long, n_shingles long, signature long, keys array<long>, spare int, histogram binary"


def _describe(words: int, similarity: float, spare: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_keys = PartKeys(similarity, spare)
        for batch in batches:
            sizes, signatures, keys, spares, histograms = [], [], [], [], []
            for found in shingle_sets(batch["text"], words):
                sizes.append(len(found))
                signatures.append(signature(found))
                own_keys, may_leave = part_keys(found)
                keys.append(own_keys)
                spares.append(may_leave)
                counts = np.bincount((found & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS)
                histograms.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(signatures, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *keys]))),
                    pa.array(spares, pa.int32()),
                    pa.array(histograms, pa.binary()),
                ],
                ["doc_id", "n_shingles", "signature", "keys", "spare", "histogram"],
            )

    return run


def signature(found: np.ndarray) -> int:
    """One signed 64-bit number that stands for a set."""
    total = mix(found).sum(dtype=np.uint64) + np.uint64(len(found))
    return int(np.array(total, np.uint64).view(np.int64))


def _candidates(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of signatures (``a``, ``b``) such that all similar sets are connected through them."""
    # Both sides of the join below read the same columns in the same partitioning, so Spark shuffles them once.
    keyed = sets.select(F.explode("keys").alias("key"), "signature").repartition("key")
    met = keyed.groupBy("key").agg(F.min("signature").alias("low"), F.max("signature").alias("high")).where("low < high")
    rows = keyed.join(met.select("key", "low"), "key").distinct()
    rows = materialize(rows, "ngram-keys")
    sizes = materialize(rows.groupBy("key").agg(F.count("*").alias("members")), "ngram-key-sizes")
    crowded = rows.join(sizes.where(F.col("members") > SMALL_KEY), "key")
    most = Window.partitionBy("signature").orderBy(F.desc("members"), "key")
    spares = sets.where("size(keys) > 0").groupBy("signature").agg(F.min("spare").alias("spare"))
    crowded = crowded.withColumn("place", F.row_number().over(most)).join(spares, "signature")
    crowded = crowded.where("place > spare and signature <> low")
    shapes = sets.where("size(keys) > 0").groupBy("signature").agg(F.first("histogram").alias("h"), F.first("n_shingles").alias("n"))
    shapes = materialize(shapes, "ngram-histograms")
    few = rows.join(sizes.where(F.col("members") <= SMALL_KEY), "key", "left_semi").drop("low")
    few = few.join(shapes.select("signature", F.col("n").alias("n_shingles")), "signature")
    other = few.select("key", F.col("signature").alias("b"), F.col("n_shingles").alias("m"))
    pairs = (
        few.withColumnRenamed("signature", "a")
        .join(other, "key")
        .where((F.col("a") < F.col("b")) & (F.least("n_shingles", "m") >= F.greatest("n_shingles", "m") * similarity - 1e-6))
        .select("a", "b")
        .distinct()
    )
    shaped = pairs.join(shapes.toDF("a", "h", "n"), "a").join(shapes.toDF("b", "g", "m"), "b")
    near = shaped.select("a", "b", "h", "g", "n", "m").mapInArrow(_may_be_similar(similarity), "a long, b long")
    return near.union(crowded.select(F.col("low").alias("a"), F.col("signature").alias("b")))


def _may_be_similar(similarity: float):
    """Drop pairs whose histograms alone differ in more elements than similar sets can."""
    differ = (1 - similarity) / (1 + similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h, g = (
                np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16) for c in ("h", "g")
            )
            most = differ * (batch["n"].to_numpy() + batch["m"].to_numpy()) + 1e-6
            keep = pa.array(np.abs(h - g).sum(axis=1) <= most)
            yield batch.select(["a", "b"]).filter(keep)

    return run


def _blocks(candidates: DataFrame, sets: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Where each distinct set is compared: ``doc_id`` of one holder, ``signature``, ``block``, ``side``.

    Many sets of a large group only met a common partner. Such a group is parted into those that
    their fine histograms connect, so that few texts have to be sent to several blocks.
    """
    members = (
        sets.join(components(candidates).withColumnRenamed("node", "signature"), "signature")
        .groupBy("component", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    )
    members = materialize(members, "ngram-members")
    large = members.groupBy("component").count().where(F.col("count") > CELL).select("component")
    large = materialize(large, "ngram-large-groups")
    if not large.isEmpty():
        crowd = materialize(members.join(large, "component", "left_semi"), "ngram-crowd")
        holders = materialize(crowd.select("doc_id").distinct(), "ngram-crowd-holders")
        shapes = texts.join(sent_if_small(holders), "doc_id", "left_semi").mapInArrow(_fine_shapes(words), "signature long, h binary")
        shapes = materialize(shapes.dropDuplicates(["signature"]), "ngram-shapes")
        placed = _placed(crowd, similarity, SHAPE_CELL).join(shapes, "signature").select("block", "side", "signature", "n", "h")
        placed = placed.repartition("block").sortWithinPartitions("block")
        parts = components(placed.mapInArrow(_connect_shapes(similarity), "a long, b long"))
        parted = crowd.drop("component").join(parts.withColumnRenamed("node", "signature"), "signature")
        members = members.join(large, "component", "left_anti").unionByName(parted)
    return _placed(members, similarity, CELL).select("doc_id", "signature", "block", "side")


def _fine_shapes(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shapes = [], []
            for found in shingle_sets(batch["text"], words):
                counts = np.bincount((found & np.uint64(FINE_BINS - 1)).astype(np.int64), minlength=FINE_BINS)
                names.append(signature(found))
                shapes.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(shapes, pa.binary())], ["signature", "h"])

    return run


def _placed(members: DataFrame, similarity: float, size: int) -> DataFrame:
    """The members of each group with the blocks (``block``, ``side``) in which they are compared.

    A group of at most ``size`` sets is one block. A larger one is cut into cells by set size and
    hash, and every two cells whose sizes can match make a block with sides 0 and 1 (2: compared
    with all).
    """
    columns = [c for c in members.columns if c != "component"]
    width = math.log(1 / similarity) * 1.0001 if similarity < 1 else 1.0
    members = materialize(members.withColumn("band", F.floor(F.log("n") / width)), "ngram-bands-of-members")
    whole = members.groupBy("component").agg(F.count("*").alias("total"))
    bands = members.groupBy("component", "band").agg(F.ceil(F.count("*") / size).alias("cells"))
    bands = materialize(bands.join(whole.where(F.col("total") > size), "component", "left_semi"), "ngram-bands")
    placed = members.join(bands, ["component", "band"], "left")
    for name, step in (("above", 1), ("below", -1)):
        beside = bands.select("component", (F.col("band") - step).alias("band"), F.col("cells").alias(name))
        placed = placed.join(beside, ["component", "band"], "left")
    cell = F.pmod(F.col("signature"), F.col("cells"))

    def block(side, *place):
        return F.struct(F.xxhash64("component", *place).alias("block"), side.cast("int").alias("side"))

    def up_to(count, make):
        return F.when(F.col(count) > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.col(count) - 1), make)).otherwise(F.array())

    band = F.col("band")
    same = up_to(
        "cells",
        lambda j: block(
            F.when(j == cell, 2).when(j > cell, 0).otherwise(1), band, F.least(j, cell), band, F.greatest(j, cell)
        ),
    )
    above = up_to("above", lambda j: block(F.lit(0), band, cell, band + 1, j))
    below = up_to("below", lambda j: block(F.lit(1), band - 1, j, band, cell))
    alone = F.array(block(F.lit(2)))
    blocks = F.when(F.col("cells").isNull(), alone).otherwise(F.concat(same, above, below))
    return placed.select(*columns, F.explode(blocks).alias("b")).select(*columns, "b.*")


def _connect_shapes(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rest = ("side", "signature", "n", "h"), None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            block = rows["block"].to_numpy()
            ends = np.flatnonzero(block[1:] != block[:-1]) + 1
            for start, end in zip([0, *ends[:-1]], ends, strict=False):
                yield _as_batch(connected_shapes(*(rows[c][start:end] for c in names), similarity))
            rest = rows.slice(ends[-1] if len(ends) else 0)
        if rest is not None:
            yield _as_batch(connected_shapes(*(rest[c] for c in names), similarity))

    return run


def connected_shapes(side, signature, size, histogram, similarity: float) -> list[tuple[int, int]]:
    """Links that connect all sets of a block whose histograms allow the similarity.

    Sides are those of :func:`similar_sets`. A set that is reached is not looked at again as a
    partner, so a block of near copies takes hardly more than one comparison a set.
    """
    side, size, names = side.to_numpy(), size.to_numpy(), signature.to_pylist()
    shapes = np.frombuffer(b"".join(histogram.to_pylist()), np.uint8).reshape(-1, FINE_BINS).astype(np.int16)
    differ = (1 - similarity) / (1 + similarity)
    links, left = [], np.arange(len(names))
    while len(left) > 1:
        first, left = int(left[0]), left[1:]
        reached = [first]
        while reached and len(left):
            i = reached.pop()
            near = np.abs(shapes[left] - shapes[i]).sum(axis=1) <= differ * (size[left] + size[i]) + 1e-6
            near &= (side[left] != side[i]) | (side[i] == 2)
            found, left = left[near].tolist(), left[~near]
            links += [(names[first], names[j]) for j in found]
            reached += found
    return links


def _links(texts: DataFrame, blocks: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links between similar sets of a block, enough to connect all that are similar."""
    blocks = materialize(blocks, "ngram-blocks")
    wanted = materialize(blocks.select("doc_id").distinct(), "ngram-holders")
    holders = texts.join(sent_if_small(wanted), "doc_id", "left_semi")
    gathered = holders.join(blocks, "doc_id").select("block", "side", "signature", "text")
    gathered = gathered.repartition("block").sortWithinPartitions("block")
    return gathered.mapInArrow(_compare(words, similarity), "a long, b long")


def _compare(words: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, {}
        for batch in batches:
            links = []
            columns = (batch[c].to_pylist() for c in ("block", "side", "signature"))
            for key, side, name, found in zip(*columns, shingle_sets(batch["text"], words), strict=True):
                if key != block:
                    links += similar_sets(held, similarity)
                    block, held = key, {}
                if signature(found) == name:  # another row may use the same id for another text
                    held[name] = (found, side)
            yield _as_batch(links)
        yield _as_batch(similar_sets(held, similarity))

    return run


def _as_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def similar_sets(held: dict[int, tuple[np.ndarray, int]], similarity: float) -> list[tuple[int, int]]:
    """Links among the sets of one block that connect all similar ones.

    ``held`` maps a name to its set and side. Sets of side 0 are compared with those of side 1,
    sets of side 2 with each other.
    """
    if len(held) < 2:
        return []
    names = list(held)
    sizes = np.array([len(found) for found, _ in held.values()])
    sides = np.array([side for _, side in held.values()])
    owner = np.repeat(np.arange(len(names)), sizes)
    elements, place, counts = np.unique(
        np.concatenate([found for found, _ in held.values()]), return_inverse=True, return_counts=True
    )
    # Elements that no other set has cannot add to an overlap; the most frequent come first.
    rank = np.empty(len(elements), np.int64)
    order = np.argsort(-counts, kind="stable")
    rank[order] = np.arange(len(elements))
    common = int((counts > 1).sum())
    ranks = rank[place]
    owner, ranks = owner[ranks < common], ranks[ranks < common]
    order = np.lexsort((ranks, owner))
    starts = np.searchsorted(owner[order], np.arange(len(names) + 1))
    paths = [ranks[order[a:b]] for a, b in zip(starts[:-1], starts[1:], strict=True)]
    stored = [i for i in range(len(names)) if sides[i] != 0]
    probes = np.array([i for i in range(len(names)) if sides[i] != 1])
    if not stored or not len(probes):
        return []
    tree = PrefixTree([paths[i] for i in stored], sizes[stored])
    forest = list(range(len(names)))

    def root(i: int) -> int:
        while forest[i] != i:
            forest[i] = forest[forest[i]]
            i = forest[i]
        return i

    links = []
    for leaf, hits in tree.similar([paths[i] for i in probes], sizes[probes], common, similarity):
        i = stored[leaf]
        for j in probes[hits].tolist():
            x, y = root(i), root(j)
            if x != y:
                forest[x] = y
                links.append((names[i], names[j]))
    return links


class PrefixTree:
    """Ordered sets stored by common beginnings.

    Sorted sets keep every subtree in one range, so a node is a range of sets and a depth; the
    elements it adds are those on which the range's first and last set still agree.
    """

    def __init__(self, paths: list[np.ndarray], sizes: np.ndarray):
        self.order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
        self.paths = [paths[i] for i in self.order]
        self.sizes = sizes[self.order]
        self.lengths = np.array([len(p) for p in self.paths])

    def similar(
        self, probes: list[np.ndarray], sizes: np.ndarray, common: int, similarity: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each stored set the probes similar to it, as (stored set, probe numbers)."""
        exact = Fraction(str(similarity))
        top, bottom = exact.numerator, exact.denominator
        has = np.zeros((common + 1, len(probes)), np.int32)
        for i, path in enumerate(probes):
            has[path + 1, i] = 1
        passed = np.cumsum(has, axis=0, dtype=np.int32)  # of each probe's elements, those up to a rank
        whole = passed[-1]
        nodes = [(0, len(self.paths), 0, np.zeros(len(probes), np.int32))]
        while nodes:
            low, high, depth, overlap = nodes.pop()
            first, last = self.paths[low], self.paths[high - 1]
            shared = min(len(first), len(last))
            apart = np.flatnonzero(first[depth:shared] != last[depth:shared])
            below = depth + int(apart[0]) if len(apart) else shared
            if below > depth:
                overlap = overlap + has[first[depth:below] + 1].sum(axis=0, dtype=np.int32)
            rest = whole - passed[first[below - 1] + 1] if below else whole
            reach = overlap + np.minimum(rest, int(self.lengths[low:high].max()) - below)
            if not (reach * (top + bottom) >= top * (sizes + int(self.sizes[low:high].min()))).any():
                continue
            while low < high and len(self.paths[low]) == below:  # sets that end here
                hits = overlap * (top + bottom) >= top * (sizes + int(self.sizes[low]))
                yield self.order[low], np.flatnonzero(hits)
                low += 1
            while low < high:
                head = self.paths[low][below]
                stop = low + 1
                while stop < high and self.paths[stop][below] == head:
                    stop += 1
                nodes.append((low, stop, below, overlap))
                low = stop


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word n-grams."""
    return ngram_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, similarity=0.9, spare=0.06)
