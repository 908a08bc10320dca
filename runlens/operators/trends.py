"""Run-level trends: failure streaks, flaky tests and ticket clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions import graph
from runlens.functions.expressions import rate
from runlens.functions.lineage import checkpointed


def failure_streaks(eligible: DataFrame) -> DataFrame:
    """Consecutive failing days per test method and app platform.

    A day fails when it has a FAILED run and no PASSED run.  Runs are first
    reduced to one row per (method, platform, day), so the window that
    numbers days only sees a few hundred rows per group even for the busiest
    test method.
    """
    keys = ["test_method", "app_platform"]
    days = (
        eligible.where(F.col("test_method").isNotNull())
        .groupBy(*keys, "exe_date")
        .agg(
            F.max((F.col("result") == F.lit("FAILED")).cast("int")).alias("_failed"),
            F.max((F.col("result") == F.lit("PASSED")).cast("int")).alias("_passed"),
        )
        .where((F.col("_failed") == 1) & (F.coalesce(F.col("_passed"), F.lit(0)) == 0))
    )
    # Gaps and islands: consecutive dates share (date - position).
    w = Window.partitionBy(*keys).orderBy("exe_date")
    islands = days.withColumn(
        "_island", F.date_sub(F.col("exe_date"), F.row_number().over(w))
    )
    streaks = islands.groupBy(*keys, "_island").agg(
        F.count(F.lit(1)).cast("int").alias("_len"), F.max("exe_date").alias("_end")
    )
    return streaks.groupBy(*keys).agg(
        F.max("_len").cast("int").alias("longest_streak"),
        F.max_by("_len", "_end").cast("int").alias("last_streak"),
        F.max("_end").alias("last_fail_date"),
    )


def flaky_tests(eligible: DataFrame) -> DataFrame:
    """Tests that both passed and failed on one build and app platform, with their failure share.

    Each run id is reduced to one row per group first (map-side combined), so
    the per-group counts are exact distinct counts without a distinct
    aggregate over a possibly hot group.
    """
    keys = ["test_method", "build_version", "app_platform"]
    per_run = eligible.groupBy(*keys, "run_id").agg(
        F.max((F.col("result") == F.lit("PASSED")).cast("int")).alias("_p"),
        F.max((F.col("result") == F.lit("FAILED")).cast("int")).alias("_f"),
    )
    groups = per_run.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("long").alias("passed_runs"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("failed_runs"),
    )
    return groups.where((F.col("passed_runs") > 0) & (F.col("failed_runs") > 0)).withColumn(
        "fail_share", rate("failed_runs", "runs")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of a bipartite graph of ``(left, right)`` edges, however long their chains.

    Returns ``(left, label)`` where ``label`` is the smallest ``left`` value of
    the component.  Left nodes that share a right node are linked to the
    smallest of them, so a right node with very many neighbours adds one link
    for each and no pairs.
    """
    e = edges.select("left", "right").distinct()
    hubs = e.groupBy("right").agg(F.min("left").alias("hub"))
    components = graph.connected_components(e.join(hubs, "right").select("left", "hub"))
    return (
        e.select("left").distinct().join(components.withColumnRenamed("node", "left"), "left", "left")
        .select("left", F.coalesce("component", "left").alias("label"))
    )


def ticket_clusters(test_fact: DataFrame) -> DataFrame:
    """Tests linked through shared tickets, clustered to closure, named by their smallest test."""
    edges = checkpointed(test_fact.where(F.col("test_case").isNotNull() & F.col("issue_key").isNotNull()).select(
        F.col("test_case").alias("left"), F.col("issue_key").alias("right")
    ).distinct())
    labels = connected_components(edges)
    e = edges.join(labels, "left")
    sizes = e.groupBy("label").agg(
        F.count_distinct("left").cast("long").alias("cluster_tests"),
        F.count_distinct("right").cast("long").alias("cluster_issues"),
    )
    return labels.join(sizes, "label").select(
        F.col("left").alias("test_case"), F.col("label").alias("cluster_id"), "cluster_tests", "cluster_issues"
    )


def _build_outcomes(eligible: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` + build: first execution date and distinct passed / failed run counts."""
    per_run = eligible.where(F.col("test_method").isNotNull() & F.col("build_version").isNotNull()).groupBy(
        *keys, "build_version", "run_id"
    ).agg(
        F.max((F.col("result") == F.lit("PASSED")).cast("int")).alias("_p"),
        F.max((F.col("result") == F.lit("FAILED")).cast("int")).alias("_f"),
        F.min("exe_date").alias("_first"),
    )
    return per_run.groupBy(*keys, "build_version").agg(
        F.min("_first").alias("first_date"),
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("long").alias("passed_runs"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("failed_runs"),
    )


def regression_onset(eligible: DataFrame) -> DataFrame:
    """Builds on which a test started failing on an app platform after passing on the previous build.

    Builds of one (test method, app platform) are ordered by the first day
    they ran, then by version text.  A build *passes* when it has passed runs
    and no failed runs, and *fails* when it has failed runs and no passed
    runs; an onset is a failing build whose predecessor passed.  Runs are
    reduced to one row per build before the window, so the window sees one
    row per build even for the busiest test.
    """
    keys = ["test_method", "app_platform"]
    builds = _build_outcomes(eligible, keys)
    w = Window.partitionBy(*keys).orderBy("first_date", "build_version")
    status = (
        F.when((F.col("failed_runs") > 0) & (F.col("passed_runs") == 0), F.lit("fail"))
        .when((F.col("passed_runs") > 0) & (F.col("failed_runs") == 0), F.lit("pass"))
        .otherwise(F.lit("mixed"))
    )
    ordered = builds.withColumn("_status", status).select(
        "*",
        F.lag("_status").over(w).alias("_prev_status"),
        F.lag("build_version").over(w).alias("previous_build"),
        F.lag("first_date").over(w).alias("previous_first_date"),
    )
    return ordered.where((F.col("_status") == F.lit("fail")) & (F.col("_prev_status") == F.lit("pass"))).select(
        "test_method", "app_platform", "build_version", "first_date", "failed_runs", "previous_build",
        "previous_first_date",
    )


def platform_parity(eligible: DataFrame) -> DataFrame:
    """Tests that pass on some app platforms and only fail on others, for the same build.

    Per (test method, build, app platform) the distinct runs are classified
    as in :func:`regression_onset`; a (test method, build) is listed when at
    least one platform passes and at least one fails, with both platform lists
    (at most a handful of values each).
    """
    per_platform = _build_outcomes(eligible.where(F.col("app_platform").isNotNull()), ["test_method", "app_platform"])
    passing = (F.col("passed_runs") > 0) & (F.col("failed_runs") == 0)
    failing = (F.col("failed_runs") > 0) & (F.col("passed_runs") == 0)
    grouped = per_platform.groupBy("test_method", "build_version").agg(
        F.array_sort(F.collect_list(F.when(passing, F.col("app_platform")))).alias("passing_platforms"),
        F.array_sort(F.collect_list(F.when(failing, F.col("app_platform")))).alias("failing_platforms"),
        F.sum("runs").cast("long").alias("runs"),
    )
    return grouped.where((F.size("passing_platforms") > 0) & (F.size("failing_platforms") > 0))
