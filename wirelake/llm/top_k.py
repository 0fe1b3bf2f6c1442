"""Exact top-k inner products by aggregating sorted lists without random access.

Vectors lie in blocks. A block keeps one sorted list per dimension, and a query reads all lists
from the end that adds most to its score. What was read bounds every vector's score from below
and above; vectors not met yet are bounded by the values just read. Reading stops once no vector
outside can be among the best k, and only the few left get their final scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wirelake.sinks.store import materialize

VECTORS = 8192
QUERIES = 2048
TOGETHER = 64
DEPTHS = (0.25, 0.5, 0.75, 1.0)


class SortedLists:
    """The vectors of a block (rows of whole numbers) with each dimension's values in order."""

    def __init__(self, names: np.ndarray, vectors: np.ndarray):
        self.names = names
        self.vectors = vectors.astype(np.float64)
        order = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, order, axis=0)
        self.place = np.empty_like(order)
        np.put_along_axis(self.place, order, np.arange(len(order))[:, None], axis=0)

    def best(self, names: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query its ``k`` best vectors other than itself, as (names, scores); ties go to smaller names."""
        queries = queries.astype(np.float64)
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        waiting = np.arange(len(queries))
        for depth in DEPTHS:
            read = max(1, round(depth * len(self.vectors)))
            high, low = self.place >= len(self.vectors) - read, self.place < read
            ends = (self.sorted[0], self.sorted[-1])
            fronts = (self.sorted[len(self.vectors) - read], self.sorted[read - 1])
            own = names[waiting, None] == self.names
            bounds = []
            for top, bottom in (ends, fronts):
                seen = up[waiting] @ ((self.vectors - top) * high).T + down[waiting] @ ((self.vectors - bottom) * low).T
                bounds.append(seen + (up[waiting] @ top + down[waiting] @ bottom)[:, None])
            least, most = (np.where(own, -np.inf, b) for b in bounds)
            outside = up[waiting] @ fronts[0] + down[waiting] @ fronts[1]
            kth = np.partition(least, -k, axis=1)[:, -k] if k <= least.shape[1] else np.full(len(waiting), -np.inf)
            done = (outside < kth) | (read == len(self.vectors))
            for row in np.flatnonzero(done).tolist():
                left = np.flatnonzero((most[row] >= kth[row]) & ~own[row])
                scores = self.vectors[left] @ queries[waiting[row]]
                order = np.lexsort((self.names[left], -scores))[:k]
                found[int(waiting[row])] = self.names[left[order]], scores[order].astype(np.int64)
            waiting = waiting[~done]
            if not len(waiting):
                break
        for i in range(len(queries)):
            yield found[i]


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; components x are taken as floor(``scale`` * x).
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to the
    smaller id, and a query is not its own result. Null vectors and those with a null or
    non-finite component take no part; vectors are compared with those of their own length.
    Queries and vectors meet in blocks of bounded size, so neither needs to fit one machine.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col("embedding").isNotNull()).where(finite)
    rows = materialize(rows.select("vec_id", F.size("embedding").alias("size"), whole.alias("v"), is_query.alias("asks")), "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, sets = -(-total // VECTORS) or 1, -(-asked // QUERIES) or 1
    own_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    own_set = F.pmod(F.xxhash64(F.lit("query"), "vec_id"), F.lit(sets)).alias("set")
    stored = rows.select("vec_id", "v", "size", own_block, F.explode(F.sequence(F.lit(0), F.lit(sets - 1)).cast("array<long>")).alias("set"))
    asking = rows.where("asks").select(
        "vec_id", "v", "size", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"), own_set
    )
    keys = ["size", "block", "set"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)]
        if len(left) and len(right):
            lists = SortedLists(*_matrix(left))
            names, queries = _matrix(right)
            for at in range(0, len(names), TOGETHER):
                some = slice(at, at + TOGETHER)
                for name, (found, scores) in zip(names[some], lists.best(names[some], queries[some], k), strict=True):
                    for column, values in zip(out, (np.full(len(found), name), found, scores), strict=True):
                        column.append(values)
        return pa.table([pa.array(np.concatenate(c)) for c in out], ["query_id", "vec_id", "score"])

    found = (
        stored.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = table["v"].combine_chunks()
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    return table["vec_id"].to_numpy(), flat.flatten().to_numpy().reshape(len(table), -1)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5)
