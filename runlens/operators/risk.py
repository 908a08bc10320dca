"""How likely each test is to fail its next run, from earlier results alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["test_method", "app_platform"]
METHOD_PRIOR, PAIR_PRIOR = 20, 30
"""Runs that the next wider group's failure rate counts for: all tests for a test, the test for one of its platforms."""
RISK_STEPS = 10_000


def finished_runs(eligible: DataFrame) -> DataFrame:
    """``(run_id, test_method, app_platform, exe_date, failed)`` of runs that passed or failed, each once.

    Of a run's copies the last ingested one counts.
    """
    copy = F.struct("ingest_date", "created_at", "result", "exe_date")
    return (
        eligible.where(F.col("result").isin("PASSED", "FAILED") & F.col("test_method").isNotNull())
        .groupBy("run_id", *PAIR).agg(F.max(copy).alias("_copy"))
        .select("run_id", *PAIR, "_copy.exe_date", (F.col("_copy.result") == F.lit("FAILED")).cast("long").alias("failed"))
    )


def learn_failure_risk(runs: DataFrame) -> DataFrame:
    """``(test_method, app_platform, risk)`` from :func:`finished_runs` rows.

    The failure rate of a test on a platform is drawn towards the test's rate
    on all platforms, and that one towards the rate of all tests, the more so
    the fewer runs there are.
    """
    pairs = runs.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_runs"), F.sum("failed").alias("_failed"))
    overall = runs.agg(F.avg("failed")).scalar()
    methods = pairs.groupBy("test_method").agg(
        ((F.sum("_failed") + METHOD_PRIOR * overall) / (F.sum("_runs") + METHOD_PRIOR)).alias("_usual"))
    return pairs.join(methods, "test_method").select(
        *PAIR, ((F.col("_failed") + PAIR_PRIOR * F.col("_usual")) / (F.col("_runs") + PAIR_PRIOR)).alias("risk"))


def ranking_quality(risks: DataFrame, runs: DataFrame) -> tuple[int, float | None]:
    """Failed runs tried, and the share of (failed, passed) comparisons in which the failed run had the higher risk.

    Ties count half; risks that agree to four decimals are ties, which bounds
    the number of rows to put in order.  Runs without a risk are left out.
    """
    r = risks.select(F.col("test_method").alias("_m"), F.col("app_platform").alias("_p"), "risk")
    steps = (
        runs.join(r, (F.col("test_method") == F.col("_m")) & F.col("app_platform").eqNullSafe(F.col("_p")))
        .groupBy(F.round(F.col("risk") * RISK_STEPS).alias("_step"))
        .agg(F.sum("failed").alias("f"), F.sum(1 - F.col("failed")).alias("p"))
    )
    below = F.coalesce(F.sum("p").over(Window.orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    won = steps.select("f", "p", (F.col("f") * (below + F.col("p") / 2)).alias("won"))
    failed, passed, wins = won.agg(F.sum("f"), F.sum("p"), F.sum("won")).first()
    return failed or 0, wins / (failed * passed) if failed and passed else None


def hold_out_quality(runs: DataFrame, first_day: dt.date) -> tuple[int, float | None]:
    """:func:`ranking_quality` on runs from ``first_day`` on, learned from the runs before it."""
    return ranking_quality(learn_failure_risk(runs.where(F.col("exe_date") < F.lit(first_day))),
                           runs.where(F.col("exe_date") >= F.lit(first_day)))


def riskiest_first(risks: DataFrame) -> DataFrame:
    """``risks`` with ``pos``, 1 for the test to run first.

    Tests are numbered within steps of risk, shifted by the number of tests in
    the steps above, so no task sorts all of them.
    """
    stepped = risks.withColumn("_step", F.floor(F.col("risk") * RISK_STEPS))
    above = Window.orderBy(F.col("_step").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = stepped.groupBy("_step").agg(F.count(F.lit(1)).alias("_n"))
    shifts = counts.select("_step", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"))
    within = Window.partitionBy("_step").orderBy(
        F.col("risk").desc(), "test_method", F.col("app_platform").asc_nulls_first())
    return stepped.join(shifts, "_step").select(
        (F.col("_above") + F.row_number().over(within)).cast("long").alias("pos"), *PAIR, "risk")
