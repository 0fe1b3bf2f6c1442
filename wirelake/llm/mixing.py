"""Mix sources to target weights by Sainte-Laguë apportionment.

Every source gets a target number of words. Blocks of equal size are allocated to the sources,
and within a source to its shards, by highest quotients (votes / 1, 3, 5, ...), so quotas are
whole numbers that add up. Each shard then lays its documents in a seeded order and takes its
quota of blocks: all of them as often as the quota allows, and the rest in a row from a seeded
start, so that nearly every document is taken whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wirelake.llm.words import word_count, words_between
from wirelake.sinks.store import materialize

BLOCK = 16
SHARD = 250_000
MOST_SHARDS = 10_000
PLANNED = ["source_size", "target", "taken", "copies", "part_start", "part_stop", "wrap_stop"]


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take ``weights`` in turn. They divide ``share`` times
    the size of everything by weight; none gets more than ``most`` times its own size, and what
    is over goes to the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = (F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    before = everything.orderBy("limit_rate", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    after = everything.orderBy("limit_rate", F.asc_nulls_last("source")).rowsBetween(0, Window.unboundedFollowing)
    return (
        sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("limit_rate", F.col("limit") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(min(share, most))))
        .withColumn("rate", (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("rate", F.max(F.when(F.col("rate") <= F.col("limit_rate"), F.col("rate"))).over(everything))
        .withColumn("target", F.coalesce(F.least("limit", F.col("weight") * F.col("rate")), "limit"))
        .select("source", "source_size", "target")
    )


def apportion(parties: DataFrame, group: str, votes: str, seats: str) -> DataFrame:
    """Add ``quota``: each party's share of its group's ``seats`` by highest quotients votes / (2k + 1).

    Parties without votes and groups without seats are left out.

    A party's seats differ from its exact share by at most half a seat per party of the group,
    scaled by its share, so only the few quotients inside that range are ranked.
    """
    parties = parties.where((F.col(votes) > 0) & (F.col(seats) > 0))
    own = Window.partitionBy(group)
    exact = F.col(votes) / F.col("_votes") * F.col(seats)
    slack = F.count("*").over(own) / (2 * F.col(seats))
    ranged = (
        parties.withColumn("_votes", F.sum(votes).over(own))
        .withColumn("_sure", F.greatest(F.lit(0), F.floor(exact * (1 - slack) + 0.5) - 1))
        .withColumn("_most", F.ceil(exact * (1 + slack) + 0.5) + 1)
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(own))
        .withColumn("_party", F.struct(*parties.columns))
    )
    quotients = ranged.select(
        group, "_party", "_sure", "_open", votes, F.explode(F.sequence("_sure", "_most")).alias("_k")
    )
    order = Window.partitionBy(group).orderBy(F.desc(F.col(votes) / (2 * F.col("_k") + 1)), "_party", "_k")
    won = quotients.withColumn("_won", (F.row_number().over(order) <= F.col("_open")).cast("long"))
    return won.groupBy("_party").agg((F.first("_sure") + F.sum("_won")).alias("quota")).select("_party.*", "quota")


def plan_mix(
    documents: DataFrame,
    size_column: str,
    weights: Sequence[float],
    share: float = 1.0,
    most: int = 2,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add to every row how much of it the mix takes.

    New columns: ``source_size`` and ``target`` of the row's source, ``taken`` (words, repeats
    counted), ``copies`` (times that the whole row is taken) and up to two further parts of it,
    words ``part_start`` to ``part_stop`` and 0 to ``wrap_stop``. No row is taken more than
    ``most`` times. Columns of these names that the input has are replaced. A null source is a
    source of its own; a null size counts as 0; repeated rows are taken one by one.
    """
    kept = [c for c in documents.columns if c.lower() not in PLANNED]
    rows = documents.select(
        F.struct(*kept).alias("row"),
        F.col(source_column).alias("source"),
        F.coalesce(F.col(size_column), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column)).alias("draw"),
    )
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    sources = sources.withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / BLOCK).cast("long"))
    quotas = apportion(sources.withColumn("everything", F.lit(0)), "everything", "target", "blocks")
    sources = materialize(
        sources.alias("s")
        .join(quotas.select(F.col("source").alias("of"), "quota"), F.col("source").eqNullSafe(F.col("of")), "left")
        .select(
            F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()).alias("source_key"),
            "source_size",
            "target",
            F.coalesce("quota", F.lit(0)).alias("source_quota"),
            F.greatest(F.lit(1), F.least(F.ceil(F.col("source_size") / SHARD), F.lit(MOST_SHARDS))).alias("shards"),
        ),
        "mix-sources",
    )
    placed = (
        rows.withColumn("source_key", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()))
        .join(sources, "source_key")
        .withColumn("shard", F.pmod("draw", "shards"))
    )
    shards = placed.groupBy("source_key", "shard", "source_quota").agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards, "source_key", "shard_size", "source_quota")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("shard_size") / BLOCK))
    shards = materialize(
        shards.withColumn("blocks", blocks)
        .withColumn("quota", F.least("quota", F.col("blocks") * most))
        .select(
            "source_key",
            "shard",
            F.expr("quota div blocks").alias("copies"),
            (F.pmod(F.xxhash64(F.lit(seed), "source_key", "shard"), "blocks") * BLOCK).alias("from"),
            (F.col("quota") % F.col("blocks") * BLOCK).alias("run"),
            (F.col("blocks") * BLOCK).alias("around"),
        ),
        "mix-shards",
    )
    earlier = Window.partitionBy("source_key", "shard").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.col("begin")

    def inside(position):
        """A position of the shard as a word number of the row, kept within the row."""
        return F.greatest(F.lit(0), F.least(position - begin, F.col("size"))).cast("long")

    return (
        placed.withColumn("begin", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .join(shards, ["source_key", "shard"], "left")
        .na.fill(0, ["copies", "from", "run", "around"])
        .withColumn("part_start", inside(F.col("from")))
        .withColumn("part_stop", inside(F.col("from") + F.col("run")))
        .withColumn("wrap_stop", inside(F.col("from") + F.col("run") - F.col("around")))
        .withColumn(
            "taken", F.col("copies") * F.col("size") + F.col("part_stop") - F.col("part_start") + F.col("wrap_stop")
        )
        .select("row.*", *PLANNED)
    )


def mix_documents(documents: DataFrame, weights: Sequence[float], share: float = 1.0, most: int = 2, seed: int = 0) -> DataFrame:
    """The documents of the mix: one row for each time that a document, or a part of it, is taken.

    Columns are those of the input. A part keeps its document's id and other columns; ``n_chars``,
    where present, follows the new text. Documents without words are left out.
    """
    planned = plan_mix(documents.withColumn("_size", word_count("text")), "_size", weights, share, most, seed=seed)
    parts = F.concat(
        F.array_repeat(F.struct(F.lit(0).cast("long").alias("start"), F.col("_size").alias("stop")), F.col("copies").cast("int")),
        F.array(
            F.struct(F.col("part_start").alias("start"), F.col("part_stop").alias("stop")),
            F.struct(F.lit(0).cast("long").alias("start"), F.col("wrap_stop").alias("stop")),
        ),
    )
    taken = planned.withColumn("_part", F.explode(F.filter(parts, lambda p: p["stop"] > p["start"])))
    start, stop = F.col("_part.start"), F.col("_part.stop")
    whole = stop - start == F.col("_size")
    text = F.when(whole, F.col("text")).otherwise(words_between(F.col("text"), start, stop))
    taken = taken.withColumn("text", text)
    if "n_chars" in documents.columns:
        taken = taken.withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return taken.select(*documents.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix takes that weighs sources 5, 2, 1 and is half as large again."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = materialize(documents.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    mixed = plan_mix(sized, "size", weights=(5, 2, 1), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
