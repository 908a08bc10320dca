"""Facet value counts for the filter menus.

Cross-filtered facets count each dimension's values under every active
filter except the dimension's own, so picking a value never hides its
siblings.  All facets of one fact are computed in a single pass: a row that
meets every filter counts for all facets, a row that fails one filter counts
for that dimension's facet alone, and others stop at once.  Entries are
counted before the shuffle, which carries at most one partial count per
(facet, value) and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG, ReportConfig
from runlens.operators.filters import DIMENSIONS, DashboardFilter, base_predicate, dimension_predicate
from runlens.operators.reports import release_bucket

TOP_BUILDS = 30

# Facets of the dashboard: (facet name, grain, value expression's column).
TEST_FACETS = ("release", "build_version", "automation_lob", "app_platform", "os_version", "project_name",
               "project_category_name", "test_case", "l1_category")
SCENARIO_FACETS = ("scenarioname",)


def _facet_entries(rows: DataFrame, facets: tuple[str, ...], flt: DashboardFilter, grain: str,
                   config: ReportConfig) -> DataFrame:
    failed, only_failed = F.lit(0), F.lit(0)
    for dim, (_, grains) in DIMENSIONS.items():
        met = dimension_predicate(flt, dim) if grain in grains else None
        if met is not None:
            fails = F.when(met, 0).otherwise(1)
            failed += fails
            only_failed += fails * (facets.index(dim) + 1 if dim in facets else 0)
    entries = F.array(*[
        F.struct(F.lit(facet).alias("facet"),
                 (release_bucket(config) if facet == "release" else F.col(DIMENSIONS[facet][0])).cast("string").alias("value"))
        for facet in facets])
    return (
        rows.where(base_predicate(flt, config) & ((failed == 0) | (failed == 1) & (only_failed > 0)))
        .select(F.inline(F.when(failed == 0, entries).otherwise(F.array(F.get(entries, only_failed - 1)))))
        .where(F.col("value").isNotNull())
        .groupBy("facet", "value").agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


def _top_builds_only(counts: DataFrame, facet: str = "build_version") -> DataFrame:
    """Keep the 30 most frequent builds (ties by build descending); other facets pass through.

    Only builds share a ranking; each value of another facet is ranked alone.
    """
    w = Window.partitionBy("facet", F.when(F.col("facet") != F.lit(facet), F.col("value"))).orderBy(
        F.col("n").desc(), F.col("value").desc())
    return counts.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= TOP_BUILDS).drop("_pos")


def cross_filtered_facets(test_fact: DataFrame, scenario_fact: DataFrame, flt: DashboardFilter,
                          config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Value counts of ten dimensions, each under every active filter except its own."""
    counts = _facet_entries(test_fact, TEST_FACETS, flt, "test", config).unionByName(
        _facet_entries(scenario_fact, SCENARIO_FACETS, flt, "scenario", config)
    )
    return _top_builds_only(counts)


GLOBAL_SCENARIO_FACETS = ("build_version", "automation_lob", "app_platform", "result", "bug_type", "method_type",
                          "project_name", "project_category_name")


def global_facets(scenario_fact: DataFrame, test_fact: DataFrame) -> DataFrame:
    """Unfiltered value counts for the release browser's nine dimensions."""
    scen = (
        scenario_fact.select(*GLOBAL_SCENARIO_FACETS)
        .unpivot([], list(GLOBAL_SCENARIO_FACETS), "facet", "value")
        .where(F.col("value").isNotNull() & ~((F.col("facet") == F.lit("bug_type")) & (F.col("value") == F.lit("NA"))))
        .groupBy("facet", "value")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )
    l1 = (
        test_fact.where(F.col("l1_category").isNotNull())
        .groupBy(F.lit("l1_category").alias("facet"), F.col("l1_category").alias("value"))
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )
    return _top_builds_only(scen.unionByName(l1))


def top_builds(scenario_fact: DataFrame, k: int = TOP_BUILDS) -> DataFrame:
    """The ``k`` most frequent builds, ties by build descending, numbered from 1."""
    order = [F.col("n").desc(), F.col("build_version").desc()]
    counts = (
        scenario_fact.where(F.col("build_version").isNotNull())
        .groupBy("build_version")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "build_version", "n")
