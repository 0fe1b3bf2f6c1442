"""Connected components of link tables that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelake.sinks.store import materialize


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` holds pairs of long ids in its first two columns; direction, repeats and links of
    a node with itself do not matter. Returns ``node`` and ``component``; nodes without a link
    to another one are absent. Null ids take no part.

    Every round moves each node to its smallest neighbour and carries the links along, so the
    table of links shrinks until none is left; the moves, replayed in order, give the answer.
    Each round is written to the shared folder, which keeps plans short and survives lost
    executors.
    """
    a, b = links.columns[:2]
    left = materialize(_between(links.select(F.col(a).alias("a"), F.col(b).alias("b"))), "links")
    nodes = left.select(F.col("a").alias("node")).union(left.select("b")).distinct()
    found = nodes.withColumn("component", F.col("node"))
    while not left.isEmpty():
        moves = materialize(
            left.union(left.select("b", "a"))
            .groupBy(F.col("a").alias("old"))
            .agg(F.min("b").alias("new"))
            .where("new < old"),
            "moves",
        )
        found = _moved(found, "component", moves)
        left = materialize(_between(_moved(_moved(left, "a", moves), "b", moves)), "links")
    return materialize(found, "components")


def _between(links: DataFrame) -> DataFrame:
    """Each link once, smaller id first, without links of a node with itself."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _moved(rows: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    return rows.join(moves.withColumnRenamed("old", column), column, "left").select(
        *(F.coalesce("new", column).alias(column) if c == column else c for c in rows.columns)
    )
