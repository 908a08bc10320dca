"""Spreading records over weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_RANGES = 1024
"""Hash ranges per shard that are numbered independently, so that no task sorts a whole shard."""


def _stable_key(key: str, text: str) -> Column:
    """Hash of the record key; a record without a key is known by its text instead."""
    return F.when(F.col(key).isNotNull(), F.xxhash64(F.lit("key"), F.col(key))).otherwise(
        F.xxhash64(F.lit("text"), F.col(text))
    )


def rendezvous_shard(record: Column, weights: Sequence[float]) -> Column:
    """The shard in which ``record``, a 64-bit hash of its key, scores best.

    Every shard draws its own uniform number from the record's key, and the
    smallest ``-ln(number) / weight`` wins.  A shard thus gets records in
    proportion to its weight, and one more shard only takes records over: all
    others keep their place because the older shards' scores do not change.
    """
    if not weights or any(w < 0 for w in weights) or not any(weights):
        raise ValueError("give at least one shard, weights of 0 or more, and one above 0")
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), record), 11) + F.lit(0.5)) / F.lit(float(2**53))
            scores.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard")))
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(
    docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with the column ``shard``; a column of that name that they already have is replaced.

    Rows that repeat a key share a shard.  Rows without a key go by their
    text.  No row moves between tasks.
    """
    return docs.withColumn("shard", rendezvous_shard(_stable_key(key, text), weights))


def shard_manifest(
    docs: DataFrame, weights: Sequence[float], added_weight: float = 1.0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Where each record goes: one row per row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8 for its record header,
    ``text_crc32`` its checksum, ``shard`` its place and ``slot`` its position
    there, counted from 0 without gaps.  ``grown_shard`` is the shard it would
    have if one more shard of ``added_weight`` were added.  A null text counts
    as empty.

    Slots follow a hash of the key.  Each shard is cut into hash ranges that
    are numbered separately and shifted by the number of rows before them, so
    a shard with a third of all rows is numbered by many tasks.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    record = _stable_key(key, text)
    rows = docs.select(
        F.col(key),
        (F.octet_length(content) + F.lit(8)).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        rendezvous_shard(record, weights).alias("shard"),
        rendezvous_shard(record, [*weights, added_weight]).alias("grown_shard"),
        F.xxhash64(F.lit("slot"), record).alias("_order"),
    ).withColumn("_range", F.pmod("_order", F.lit(SLOT_RANGES)))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        docs.select(rendezvous_shard(record, weights).alias("shard"),
                    F.pmod(F.xxhash64(F.lit("slot"), record), F.lit(SLOT_RANGES)).alias("_range"))
        .groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("_rows"))
        .select("shard", "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("shard", "_range").orderBy("_order", key, "text_crc32", "size")
    return (
        rows.join(ranges, ["shard", "_range"])
        .withColumn("slot", (F.col("_before") + F.row_number().over(within) - 1).cast("long"))
        .select(key, "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
    )
