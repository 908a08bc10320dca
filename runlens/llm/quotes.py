"""Conversations from messages that quote each other, without the quotes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.lineage import checkpointed

QUOTE = re.compile(r"(?:[ \t]{0,3}>)+")
INTRODUCTION = re.compile(r"\b(wrote|writes|schrieb|a écrit|escribió)\s*:\s*$")
"""Lines such as "On Monday, Ann wrote:" that mail programs put before a quote."""

SLICES = 1024
"""Equal slices of the range of keys in which a line's origin is looked up."""


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Each line's quote level and its text without quote marks."""
    lines = []
    for line in text.split("\n"):
        mark = QUOTE.match(line)
        lines.append((mark[0].count(">"), line[mark.end():].removeprefix(" ")) if mark else (0, line))
    return lines


def passage_digest(line: str) -> bytes | None:
    """Digest of a line without regard to case and white space; None for a blank one."""
    words = line.lower().split()
    return xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass")) if words else None


def own_text(lines: list[tuple[int, str]]) -> str:
    """The lines that are not quoted, without the lines that introduce a quote."""
    own = [line for (level, line), (following, _) in zip(lines, [*lines[1:], (0, "")])
           if not level and not (following and INTRODUCTION.search(line))]
    return "\n".join(own).strip()


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    passage = pa.struct([("level", pa.int32()), ("digest", pa.binary())])
    for batch in batches:
        texts, passages = [], []
        for value in batch.column(1):
            lines = quote_levels(value.as_py() or "")
            own = own_text(lines)
            units = [(0, line) for line in own.split("\n")] + [unit for unit in lines if unit[0]]
            texts.append(own)
            passages.append([{"level": level, "digest": digest} for level, digest in
                             dict.fromkeys((level, passage_digest(line)) for level, line in units) if digest])
        yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(passages, pa.list_(passage))],
                              names=["key", "text", "passages"])


def link_quotes(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """One row per message: its conversation, what it replies to, and its own text.

    Returns ``conversation_id`` (the smallest key in the conversation),
    ``position`` (from 0, replies after what they reply to), the key,
    ``reply_to``, ``quoted_level`` (deepest quote in the message) and ``text``
    without quotes.  Keys are numbers and rank messages by time.  A quoted line
    belongs to the last message before that has it as text of its own.  A
    message replies to the message that most of its lines of the outermost
    quote level belong to, the later one in a tie.  Quotes whose origin is not among the messages are
    removed all the same.

    Rows without a key are left out, since nothing can refer to them; of rows
    that repeat a key the one with the smallest text counts.  A null text is
    an empty message.
    """
    rows = messages.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.min(F.col(text).cast("string")).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    parsed = checkpointed(rows.mapInArrow(
        _parse, f"key {key_type}, text string, passages array<struct<level int, digest binary>>"))
    replies = (
        _origins(parsed.select("key", F.inline("passages")))
        .groupBy("key", "origin").agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("key").agg(F.max(F.struct("lines", "origin"))["origin"].alias("reply_to"))
    )
    linked = checkpointed(
        parsed.withColumn("quoted_level", F.coalesce(F.array_max("passages.level"), F.lit(0)))
        .drop("passages").join(replies, "key", "left"))
    starts = _conversation_starts(linked.where(F.col("reply_to").isNotNull()).select("key", "reply_to"))
    messages = linked.join(starts, "key", "left").withColumn("conversation_id", F.coalesce("start", "key"))
    return _with_position(messages, *linked.agg(F.min("key"), F.max("key")).first()).select(
        "conversation_id", "position", F.col("key").alias(key), "reply_to", "quoted_level", F.col("text").alias(text))


def _conversation_starts(replies: DataFrame) -> DataFrame:
    """``(key, start)`` for each reply: the first message of its conversation.

    A message replies to one earlier message, so following the replies ends at
    the smallest key.  Each round doubles the distance that a message sees
    back, and only messages that do not see the start yet take part in it.
    """
    parents = replies.select(F.col("key").alias("reply_to"), F.lit(True).alias("goes_on"))
    seen = checkpointed(replies.join(parents, "reply_to", "left").select(
        "key", F.col("reply_to").alias("start"), F.coalesce("goes_on", F.lit(False)).alias("goes_on")))
    while not (open_ends := seen.where("goes_on")).isEmpty():
        further = seen.select(F.col("key").alias("via"), F.col("start").alias("beyond"), F.col("goes_on").alias("still"))
        moved = open_ends.join(further, F.col("start") == F.col("via")).select(
            "key", F.col("beyond").alias("start"), F.col("still").alias("goes_on"))
        seen = seen.where(~F.col("goes_on")).unionByName(checkpointed(moved))
    return seen.select("key", "start")


def _time_slice(lowest: int, highest: int) -> Column:
    """Which of ``SLICES`` equal parts of the range of keys a key lies in."""
    return F.floor((F.col("key") - lowest) / F.lit((highest - lowest) / SLICES + 1))


def _with_position(messages: DataFrame, lowest: int | None, highest: int | None) -> DataFrame:
    """Numbers each conversation's messages from 0 by key, counted per time slice so that a long one is shared out."""
    sliced = messages.withColumn("slice", _time_slice(lowest or 0, highest or 0))
    earlier = Window.partitionBy("conversation_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("conversation_id", "slice").agg(F.count(F.lit(1)).alias("rows")).select(
        "conversation_id", "slice", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("conversation_id", "slice").orderBy("key")
    return sliced.join(offsets, ["conversation_id", "slice"]).withColumn(
        "position", F.col("before") + F.row_number().over(within) - 1)


def _origins(passages: DataFrame) -> DataFrame:
    """``(key, origin)`` for each line of the outermost quote level: the last earlier message that wrote it.

    Time is cut into slices, and each slice of a line's history starts from
    what the slices before it hand on, so a line that very many messages share
    is looked up by many tasks.
    """
    lowest, highest = passages.agg(F.min("key"), F.max("key")).first()
    if lowest is None:
        lowest = highest = 0
    lines = passages.where(F.col("level") <= 1).select(
        "digest", "key", F.when(F.col("level") == 0, F.col("key")).alias("own"),
        _time_slice(lowest, highest).alias("slice"))
    earlier = Window.partitionBy("digest").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = lines.groupBy("digest", "slice").agg(F.max("own").alias("latest")).select(
        "digest", "slice", F.max("latest").over(earlier).alias("handed_on"))
    before = Window.partitionBy("digest", "slice").orderBy("key").rangeBetween(Window.unboundedPreceding, -1)
    return (
        lines.join(slices, ["digest", "slice"])
        .select("key", "own", F.coalesce(F.max("own").over(before), "handed_on").alias("origin"))
        .where(F.col("own").isNull() & F.col("origin").isNotNull()).select("key", "origin")
    )
