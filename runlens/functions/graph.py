"""Connected components of large graphs with DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.lineage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph given by the first two columns of ``edges``.

    Returns ``(node, component)`` with ``component`` the smallest node of the
    component; nodes without an edge to another node are left out.

    Alternates two steps until nothing changes.  The large star links every
    larger neighbour of a node to the smallest node next to it, the small star
    does the same for its smaller neighbours.  Both keep the components, never
    add edges, and shrink any shape, long chains included, in a logarithmic
    number of rounds.  Minima are combined before the shuffle, so a node with
    very many neighbours costs one partial minimum per task.  Each round is
    written to the checkpoint folder.
    """
    a, b = edges.columns[:2]
    stars = checkpointed(_oriented(edges.select(F.col(a).alias("u"), F.col(b).alias("v"))))
    state = _fingerprint(stars)
    while state[0]:
        stars = checkpointed(_small_star(_large_star(stars)))
        previous, state = state, _fingerprint(stars)
        if state == previous:
            break
    members = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots)


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``u`` to the smaller node ``v``."""
    return edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    # The edges whose far end is the larger one are the given edges, read from v.
    far = edges.select(F.col("v").alias("u"), F.col("u").alias("far"))
    return _oriented(far.join(smallest, "u").select(F.col("far").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _oriented(moved.union(smallest.select("u", F.col("m").alias("v"))))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")), F.bit_xor(F.xxhash64("v", "u"))
    ).first())
