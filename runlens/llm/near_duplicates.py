"""Groups of near-identical documents: circulant MinHash finds candidates, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.graph import connected_components
from runlens.functions.lineage import checkpointed

WORDS = 5
"""Words in a shingle."""
BANDS, ROWS = 20, 5
"""At a similarity of 0.85, two documents miss each other in all bands once in 120,000 pairs."""
PART_SETS, PART_SHINGLES = 2048, 4_000_000
"""A bucket beyond either size is compared part by part, each pair of parts in a task of its own."""

_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]


def _mix(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers, in place."""
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    return x


def shingle_set(text: bytes, size: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z in lower case; of all words if there are fewer."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs += hashes[i : i + len(runs)]
        _mix(runs)
    return np.unique(runs)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the set's MinHash signature.

    The first permutation spreads the shingles over the circle of 32-bit
    numbers.  The second one ranks the numbers on that circle, and coordinate
    ``k`` is the lowest rank after turning the circle by ``k``, so two
    permutations give all coordinates.
    """
    placed = (_mix(shingles.copy()) >> np.uint64(32)).astype(np.uint32)
    signature = np.full(len(_SHIFTS), 2**32 - 1, np.uint32)
    for start in range(0, len(placed), 1024):
        ranks = placed[None, start : start + 1024] + _SHIFTS
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            ranks ^= ranks >> np.uint32(shift)
            ranks *= np.uint32(factor)
        ranks ^= ranks >> np.uint32(16)
        np.minimum(signature, ranks.min(axis=1), out=signature)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def set_name(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, bands = [], [], []
        for value in batch.column("text"):
            shingles = shingle_set(value.as_py() or b"")
            sizes.append(len(shingles))
            names.append(set_name(shingles) if len(shingles) else None)
            bands.append(band_keys(shingles) if len(shingles) else None)
        yield pa.record_batch(
            [batch.column("key"), batch.column("row"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], names=["key", "row", "n_shingles", "set", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of the texts whose set is the wanted one; rows that repeat a key may hold another text."""
    for batch in batches:
        for name, text in zip(batch.column("set"), batch.column("text")):
            shingles = shingle_set(text.as_py() or b"")
            if set_name(shingles) == name.as_py():
                yield pa.record_batch([pa.array([name.as_py()], pa.binary()), pa.array([shingles.tobytes()], pa.binary())],
                                      names=["set", "shingles"])


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which reach each other through pairs of ``percent`` similarity or more."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owners, column = owners[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], np.cumsum(np.diff(column[order], prepend=-1) > 0) - 1
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        block = np.zeros((len(sets), int(column[high - 1]) - start + 1), np.float32)
        block[owners[low:high], column[low:high] - start] = 1
        overlap += block @ block.T
    union = sizes[:, None] + sizes[None, :] - overlap
    similar = 100 * overlap.astype(np.float64) >= percent * union
    links, waiting = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        reached = [root] if waiting[root] else []
        waiting[root] = False
        while reached:
            at = reached.pop()
            for other in np.flatnonzero(similar[at] & waiting):
                waiting[other] = False
                links.append((at, int(other)))
                reached.append(int(other))
    return links


def _row_name(key: str, text: str) -> Column:
    """Names a row by its key, or by its text if it has none."""
    return F.when(F.col(key).isNotNull(), F.concat(F.lit("k"), F.col(key).cast("string"))).otherwise(
        F.concat(F.lit("t"), F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))))


def group_near_duplicates(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for each row of ``docs``.

    Documents are linked if their sets of five-word shingles are ``percent``
    similar or more (Jaccard).  ``component_id`` is the smallest key that a
    document reaches over links, and ``kept`` marks the document with that
    key.  A document without words is linked with nothing.  A row without a
    key belongs to its group, and is kept only if no row of it has a key.

    Equal sets count as one from the start, so exact copies cost one row each.
    Buckets of the signature bands with the same members are compared once.
    Only documents in a bucket with another set are read again, to compare
    full sets.  Very large buckets are cut into parts that are compared in
    pairs of parts, so no task holds a whole bucket and no pair is left out.
    """
    rows = docs.select(F.col(key).alias("key"), _row_name(key, text).alias("row"), F.col(text).cast("binary").alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    sketches = checkpointed(rows.mapInArrow(
        _sketches, f"key {key_type}, row string, n_shingles long, set binary, bands array<long>"))
    sets = sketches.where(F.col("set").isNotNull()).groupBy("set").agg(
        F.min("row").alias("row"), F.any_value("bands").alias("bands"), F.any_value("n_shingles").alias("n_shingles"))
    placed = checkpointed(sets.select("set", "row", "n_shingles", F.explode("bands").alias("bucket")))
    buckets = (
        placed.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("n_shingles"),
             F.bit_xor(F.xxhash64("set")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "set")).alias("y"))
        .where(F.col("n") > 1)
        .groupBy("n", "n_shingles", "x", "y").agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.greatest(F.col("n") / PART_SETS, F.col("n_shingles") / PART_SHINGLES))
                .cast("int").alias("parts"))
    )
    members = checkpointed(placed.join(buckets, "bucket").select("set", "row", "bucket", "parts"))
    wanted = members.select("set", "row").distinct()
    full = (
        rows.select("row", "text").join(wanted, "row").select("set", "text")
        .mapInArrow(_full_sets, "set binary, shingles binary").dropDuplicates(["set"])
    )
    part = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    tasks = (
        members.join(full, "set")
        .select("set", "shingles", "bucket", part.alias("part"),
                F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("set", "shingles", "bucket", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    )

    def confirm(table: pa.Table) -> pa.Table:
        names = table.column("set").to_pylist()
        links = spanning_links([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()], percent)
        return pa.table({"a": pa.array([names[i] for i, _ in links], pa.binary()),
                         "b": pa.array([names[j] for _, j in links], pa.binary())})

    links = tasks.groupBy("bucket", "a", "b").applyInArrow(confirm, "a binary, b binary")
    components = connected_components(links)
    labelled = sketches.select("key", "n_shingles", "set").join(
        components.withColumnRenamed("node", "set"), "set", "left"
    ).withColumn("component", F.coalesce("component", "set"))
    smallest = labelled.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("key").alias("smallest"))
    component_id = F.when(F.col("component").isNull(), F.col("key")).otherwise(F.col("smallest"))
    return labelled.join(smallest, "component", "left").select(
        F.col("key").alias(key), "n_shingles", component_id.alias("component_id"),
        F.col("key").eqNullSafe(component_id).alias("kept"),
    )
