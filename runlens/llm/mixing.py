"""Mixing sources to target weights without repeating any source too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.lineage import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
DRAW_RANGES = 4096
"""Ranges of the random draw per source; only running sums within a range are computed row by row."""


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """``(source, weight)``: the weights of ``cycle`` in turn over the sources by name, a missing name last."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.select("source").distinct().select(
        "source", F.element_at(weights, (position % len(cycle) + 1).cast("int")).alias("weight")
    )


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Targets per source from ``(source, source_size, weight)``, in the same unit as the sizes.

    Together the sources get ``share`` times the size of all of them, split by
    weight.  A source whose part would exceed ``max_epochs`` times its size is
    clamped there and its excess goes to the others by weight, and so on until
    no source is above.  A source of weight 0 gets nothing.  That end state has
    a closed form: sources fill up in
    the order of ``capacity / weight``, and the level of the others is the
    largest value of (total - capacity already clamped) / (weight left).
    There is one row per source here, whatever the number of documents.
    """
    capacity = F.col("source_size") * F.lit(float(max_epochs))
    fills = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    clamped = F.coalesce(F.sum("_capacity").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(fills.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.try_divide(F.col("_total") - clamped, left)
    weighted = F.col("weight") > 0
    return (
        sources.withColumn("_capacity", F.when(weighted, capacity).otherwise(0.0))
        .withColumn("_full_at", F.when(weighted, F.try_divide(F.col("_capacity"), F.col("weight"))).otherwise(-1.0))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .select("source", "source_size", F.least("_capacity", F.coalesce("_level", F.lit(0.0)) * F.col("weight")).alias("target"))
    )


def _same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5, max_epochs: int = 2, seed: int = 17,
    key: str = "doc_id", source: str = "source", text: str = "text",
) -> DataFrame:
    """How often each document is taken so that every source meets its target.

    Returns one row per row of ``docs``: the key, ``source``, ``size`` (words),
    ``source_size``, ``target`` (of its source, in words), ``copies`` and
    ``taken`` (``size * copies``).  ``weights`` has ``(source, weight)``;
    without it the sources weigh 3, 1, 2 in turn.  A source without a weight,
    or with weight 0, is not taken.  A null source is a source of its own, a
    null or blank text has size 0.

    Every document is taken as many whole times as its source's target allows.
    The rest of the target is met by one more copy of some documents: those
    first in a seeded random order, up to the document that brings the sum
    nearest to the target.  The order is cut into ranges whose sums are known,
    so the running sum never needs a whole source in one task.
    """
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")
    sized = checkpointed(docs.select(
        F.col(key).alias("_key"), F.col(source).alias("source"), words.alias("size"),
        F.xxhash64(F.lit(seed), F.col(key), F.when(F.col(key).isNull(), F.col(text))).alias("_draw"),
    ).withColumn("_range", F.shiftright("_draw", 52)))
    ranges = sized.groupBy("source", "_range").agg(F.sum("size").alias("_range_size"))
    sources = ranges.groupBy("source").agg(F.sum("_range_size").alias("source_size"))
    weights = cyclic_weights(sources) if weights is None else weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    targets = water_fill(
        sources.join(weights.withColumnRenamed("source", "_s"), _same(F.col("source"), F.col("_s")), "left")
        .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")),
        share, max_epochs,
    ).withColumnRenamed("source", "_s")
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    cuts = ranges.select("source", "_range", F.coalesce(F.sum("_range_size").over(before), F.lit(0)).alias("_before"))
    plan = (
        cuts.join(targets, _same(F.col("source"), F.col("_s")), "left")
        .select(
            F.col("source").alias("_s"), F.col("_range").alias("_r"), "_before", "source_size",
            F.coalesce("target", F.lit(0.0)).alias("target"),
        )
        .withColumn("_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))
    )
    running = Window.partitionBy("source", "_range").orderBy("_draw", "_key", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_before") + F.sum("size").over(running) - F.col("size") / 2
    copies = F.col("_whole") + ((F.col("_rest") > 0) & (middle <= F.col("_rest"))).cast("long")
    return (
        sized.join(plan, _same(F.col("source"), F.col("_s")) & (F.col("_range") == F.col("_r")))
        .withColumn("copies", copies)
        .select(
            F.col("_key").alias(key), "source", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
            "target", "copies", (F.col("size") * F.col("copies")).alias("taken"),
        )
    )
