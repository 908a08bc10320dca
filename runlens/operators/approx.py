"""Approximate aggregates for cheap dashboard tiles.

Distinct runs use a HyperLogLog sketch, which merges map-side and ships one
small sketch per group and task.  The sketch lists its values while they are
few, so small groups come out exact by the same method.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.operators.reports import breakdown

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
SKETCH_LG_K = 16


def approx_distinct_tests_by_lob(test_fact: DataFrame) -> DataFrame:
    """Distinct tests per line of business, counted in two steps: there are few tests per line of business."""
    return (
        test_fact.where(F.col("automation_lob").isNotNull())
        .groupBy("automation_lob", "test_case").agg(F.lit(1))
        .groupBy("automation_lob").agg(F.count("test_case").cast("double").alias("approx_tests"))
    )


def approx_distinct_runs_by_build(test_runs: DataFrame) -> DataFrame:
    """Estimated distinct run ids per build version, NULL build included (within about 0.5%)."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("run_id", SKETCH_LG_K))
    return test_runs.groupBy("build_version").agg(
        F.coalesce(sketch, F.lit(0)).cast("double").alias("approx_runs"))


def approx_pass_rate_quantiles(test_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of per-test pass rate (rank error about 1/accuracy); NULL without rows."""
    rates = breakdown(test_rows, "test_case")
    q = rates.agg(F.percentile_approx("pass_rate", list(QUANTILES), accuracy).alias("_q"))
    positions = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(x).alias("quantile")) for i, x in enumerate(QUANTILES)])
    return q.select("_q", F.explode(positions).alias("z")).select(
        F.col("z.quantile").alias("quantile"), F.get("_q", F.col("z.i")).cast("double").alias("pass_rate"))


def approx_top_failing_tests(eligible: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` test methods by failed runs.

    The per-method count is exact: failed runs are first reduced to distinct
    ``(method, run)`` pairs, a shuffle spread over all run ids, and then
    counted with map-side partial counts, which is as cheap as a sketch for
    this shape and leaves no estimation error in the ranking.
    """
    counts = (
        eligible.where((F.col("result") == F.lit("FAILED")) & F.col("test_method").isNotNull())
        .select("test_method", "run_id")
        .distinct()
        .groupBy("test_method")
        .agg(F.count(F.lit(1)).cast("double").alias("approx_failed"))
    )
    order = [F.col("approx_failed").desc(), F.col("test_method").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "test_method",
                      "approx_failed")
