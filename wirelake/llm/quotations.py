"""Rebuild conversations from messages that quote each other.

A reply repeats what it answers behind ``>`` marks, and answers to answers nest. Every quoted
level is normalised and hashed, and so is every message's own text. Joining the hashes tells
which message a reply answers, and following the answers back gives the conversation. The quotes
themselves are then no longer needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirelake.llm.quality_rules import let
from wirelake.sinks.store import materialize

QUOTE = r"^[ \t]*(>[ \t]*)+"
#: The line that mail programs put above a quote, in four languages.
INTRODUCTION = r"(?i)^(on|am|le|el) .*(wrote|schrieb|a écrit|escribió) ?:\s*$"


def quote_levels(text: Column) -> Column:
    """The text by quote level, as an array: level 0 is the message's own, without introductions."""

    def split_up(lines: Column) -> Column:
        top = F.array_max(F.transform(lines, lambda x: x["level"]))
        return F.transform(
            F.sequence(F.lit(0), F.coalesce(top, F.lit(0))),
            lambda level: F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["text"]), "\n"),
        )

    def parsed(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, QUOTE, 0), F.lit(">"))
        return F.struct(level.alias("level"), F.regexp_replace(line, QUOTE, "").alias("text"))

    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: ~line.rlike(INTRODUCTION))
    return let(F.transform(lines, parsed), split_up)


def passage_hash(text: Column) -> Column:
    """Hash of the letters and digits of a passage, whatever its case, spacing and line breaks; null if none."""
    bare = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "")
    return F.when(bare != "", F.xxhash64(bare))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Order messages into conversations, without their quotes.

    ``messages`` has ``message_id`` (a later message has a larger one) and ``text``. Returns per
    message ``conversation_id`` (the first message's id), ``turn`` (how many answers lead to it,
    the first message has 0), ``message_id``, ``reply_to`` and ``text`` (its own). A reply belongs
    to the earliest message that says what it quotes, best with the same quotes below, else to
    what is quoted one level deeper, and so on. A message that quotes nothing known, or has no
    text, begins a conversation. Repeated rows are returned repeatedly.
    """
    parsed = materialize(
        messages.select("message_id", quote_levels(F.col("text")).alias("levels")).withColumn(
            "hashes", F.transform("levels", passage_hash)
        ),
        "messages",
    )

    def thread(level: Column) -> Column:
        """Hash of a level together with all that is quoted below it."""
        return F.xxhash64(F.lit("thread"), F.array_join(F.slice("hashes", level + 1, F.size("hashes")).cast("array<string>"), " "))

    first = F.lit(0)
    said = parsed.where(F.col("hashes")[0].isNotNull())
    said = said.select("message_id", F.explode(F.array(thread(first), F.col("hashes")[0])).alias("said"))
    said = said.groupBy("said").agg(F.min("message_id").alias("original"))
    quoted = F.transform(
        F.filter(F.sequence(F.lit(1), F.size("hashes") - 1), lambda k: F.get("hashes", k).isNotNull()),
        lambda k: F.array(
            F.struct((2 * k).alias("choice"), thread(k).alias("said")),
            F.struct((2 * k + 1).alias("choice"), F.get("hashes", k).alias("said")),
        ),
    )
    quotes = parsed.where("size(hashes) > 1").select("message_id", F.explode(F.flatten(quoted)).alias("q"))
    replies = (
        quotes.select("message_id", "q.*")
        .join(said, "said")
        .where("original < message_id")
        .groupBy("message_id")
        .agg(F.min(F.struct("choice", "original"))["original"].alias("reply_to"))
    )
    replies = materialize(replies, "replies")
    begun = first_messages(replies)
    return (
        parsed.join(replies, "message_id", "left")
        .join(begun, "message_id", "left")
        .select(
            F.coalesce("first", "message_id").alias("conversation_id"),
            F.coalesce("turn", F.lit(0).cast("long")).alias("turn"),
            "message_id",
            "reply_to",
            F.btrim(F.col("levels")[0], F.lit(" \t\r\n")).alias("text"),
        )
    )


def first_messages(replies: DataFrame) -> DataFrame:
    """The ``first`` message behind each reply, and how many answers lead there (``turn``).

    Each round doubles how far back every reply has looked, so long exchanges take few rounds.
    """
    reached = replies.select("message_id", F.col("reply_to").alias("first"), F.lit(1).cast("long").alias("turn"))
    done = None
    while True:
        further = reached.select(F.col("message_id").alias("first"), F.col("first").alias("earlier"), F.col("turn").alias("more"))
        if done is not None:
            further = further.union(done.select("message_id", "first", "turn"))
        looked = materialize(reached.join(further, "first", "left"), "looked-back")
        ended = looked.where("earlier is null").select("message_id", "first", "turn")
        done = ended if done is None else done.union(ended)
        reached = looked.where("earlier is not null").select(
            "message_id", F.col("earlier").alias("first"), (F.col("turn") + F.col("more")).alias("turn")
        )
        if reached.isEmpty():
            return done
