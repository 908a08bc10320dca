"""The two fact tables: test grain and scenario grain.

Pipeline: eligible runs -> both catalog branches -> distinct-run rollup ->
remove holidays, excluded methods and unreportable lines of business ->
issue enrichment -> classification -> bug age and recency rank.

Plan notes
----------
* Row filters that only read rollup columns (holidays, exclusions, LOBs) run
  before the issue joins, so enrichment touches only reportable rows.
* Issue details (resolution, flags, project, platform count) are computed once
  per issue key, current or former, and joined to the rollup in one left join.
  The join key is a struct: rows without a ticket, the majority, carry a hash
  in place of the ticket, so they spread over the shuffle partitions; they can
  never match.  Skew among real tickets is left to adaptive skew-join
  splitting.  Nothing of this reads the runs again: each catalog branch scans
  them once.
* The recency rank is a dense rank over a handful of (app platform, LOB)
  partitions.  Ranking the fact rows directly would put each partition in a
  single task; instead the distinct (pair, date) triples of the rollup are
  ranked and joined back (enrichment's left joins neither add nor remove
  triples), and that side is small enough for adaptive execution to broadcast.
  The rank is not a stored column, so facts built for storage skip it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG, ReportConfig
from runlens.operators import classify as C
from runlens.operators.issues import (
    FLAG_COLUMNS, current_keys, former_keys, issue_flags, normalised_ticket, resolve_tickets,
)
from runlens.operators.runs import catalog_branches, drop_excluded, drop_lobs, eligible_runs, rollup_runs
from runlens.sources.load import Sources
from runlens.sources.schemas import GRAIN_NAME, built_fact_columns

ISSUE_COLUMNS = [
    "issue_id", "issue_key", "status", "priority", "issue_type", "bug_creation_date",
    "bug_resolution_date", "project_name", "project_category_name", "no_of_platforms",
    *FLAG_COLUMNS, "frequency", "pfc_kind",
]


def run_rollup(
    sources: Sources, grain: str, config: ReportConfig = DEFAULT_CONFIG, eligible: DataFrame | None = None
) -> DataFrame:
    """Distinct-run rollup of both catalog branches at the given grain.

    At scenario grain, excluded test methods are removed before grouping.
    ``eligible`` may pass already computed eligible runs to share one scan.
    """
    if eligible is None:
        eligible = eligible_runs(sources.test_runs, sources.test_executions, config)
    if grain == "scenario":
        eligible = drop_excluded(eligible, "test_method", sources.excluded_methods)
    branches = catalog_branches(
        eligible, sources.method_catalog, sources.case_catalog, sources.feature_catalog, config
    )
    return rollup_runs(branches, grain)


def reportable(rollup: DataFrame, sources: Sources, grain: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drop holiday dates, excluded methods (test grain) and unreportable LOBs."""
    holidays = sources.holidays.select(F.try_to_date(F.col("holiday_date")).alias("_holiday"))
    out = rollup.join(holidays, F.col("exe_date") == F.col("_holiday"), "left_anti")
    if grain == "test":
        out = drop_excluded(out, GRAIN_NAME[grain], sources.excluded_methods)
    return drop_lobs(out, config.excluded_lobs)


def ticket_details(sources: Sources, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per issue key ``t``, current or former: every matching issue with its details, repeats multiplied.

    One output row per combination of former-key match, current-key match and
    platform-count row, exactly as the successive left joins would multiply
    the fact rows.
    """
    keys = former_keys(sources.issue_changelog).select(F.col("key").alias("t")).union(
        current_keys(sources.issues).select("key")).where(F.col("t").isNotNull()).distinct()
    resolved = resolve_tickets(keys, sources.issue_changelog, sources.issues)
    flags = issue_flags(sources.issues, config).select(
        "issue_id", "issue_key", "status", "priority", "issue_type",
        F.col("created").alias("bug_creation_date"), F.col("resolution_date").alias("bug_resolution_date"),
        "project_id", *FLAG_COLUMNS, "frequency", "pfc_kind",
    )
    projects = sources.projects.select(
        F.col("project_id").alias("_project_id"), "project_name", "project_category_name"
    )
    counts = sources.issue_platform_counts.select(F.col("issue_key").alias("_count_key"), "no_of_platforms")
    return (
        resolved.join(flags, "issue_id", "left")
        .join(projects, F.col("project_id") == F.col("_project_id"), "left")
        .join(counts, F.col("issue_key") == F.col("_count_key"), "left")
        .select("t", *ISSUE_COLUMNS)
    )


SPREAD_BY = ("exe_date", "build_version", "os_version", "app_platform", "pipeline")
"""Narrow columns whose hash stands in for the ticket of rows without one."""


def enrich(rows: DataFrame, sources: Sources, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attach issue, project and platform-count details to rollup rows by ticket."""
    ticket = normalised_ticket("bug_id")
    keyed = rows.withColumn("_key", F.struct(
        ticket.isNull().alias("spread"), F.coalesce(ticket, F.xxhash64(*SPREAD_BY).cast("string")).alias("ticket")))
    details = ticket_details(sources, config).withColumn(
        "_details_key", F.struct(F.lit(False).alias("spread"), F.col("t").alias("ticket")))
    joined = keyed.join(details, F.col("_key") == F.col("_details_key"), "left")
    return joined.select(*rows.columns, *ISSUE_COLUMNS)


def recency_rank(df: DataFrame, dates_from: DataFrame | None = None) -> DataFrame:
    """Add ``rnk``: dense rank of ``exe_date``, newest first, per (app platform, LOB).

    ``dates_from`` may supply the same (pair, date) triples from a cheaper
    upstream table; by default they are taken from ``df``.
    """
    pairs = ["app_platform", "automation_lob"]
    days = (df if dates_from is None else dates_from).select(*pairs, "exe_date").distinct()
    ranked = days.withColumn(
        "rnk", F.dense_rank().over(Window.partitionBy(*pairs).orderBy(F.col("exe_date").desc()))
    ).select(*[F.col(c).alias(f"_r_{c}") for c in (*pairs, "exe_date")], F.col("rnk").cast("int"))
    cond = (
        F.col("app_platform").eqNullSafe(F.col("_r_app_platform"))
        & F.col("automation_lob").eqNullSafe(F.col("_r_automation_lob"))
        & (F.col("exe_date") == F.col("_r_exe_date"))
    )
    return df.join(ranked, cond, "left").drop("_r_app_platform", "_r_automation_lob", "_r_exe_date")


def reportable_rollup(
    sources: Sources, grain: str, config: ReportConfig = DEFAULT_CONFIG, eligible: DataFrame | None = None
) -> DataFrame:
    """The rollup rows that reach the facts: holidays, excluded methods and unreportable LOBs removed."""
    return reportable(run_rollup(sources, grain, config, eligible), sources, grain, config)


def enriched_rows(
    sources: Sources, grain: str, config: ReportConfig = DEFAULT_CONFIG, eligible: DataFrame | None = None,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Rollup rows, reportable only, with issue details attached."""
    if rollup is None:
        rollup = reportable_rollup(sources, grain, config, eligible)
    return enrich(rollup, sources, config)


def classified_rows(
    sources: Sources, grain: str, config: ReportConfig = DEFAULT_CONFIG, eligible: DataFrame | None = None,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Enriched rows with failure type and subtypes."""
    return C.classify(enriched_rows(sources, grain, config, eligible, rollup))


def l1_category_rows(
    sources: Sources, grain: str, config: ReportConfig = DEFAULT_CONFIG, eligible: DataFrame | None = None,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Classified rows with their final failure category."""
    return classified_rows(sources, grain, config, eligible, rollup).withColumn("l1_category", C.l1_category())


def build_fact(
    sources: Sources, grain: str, config: ReportConfig = DEFAULT_CONFIG, eligible: DataFrame | None = None,
    with_rank: bool = True,
) -> DataFrame:
    """The fact table of one grain: 39 columns at test grain, 38 at scenario grain.

    ``with_rank=False`` leaves ``rnk`` NULL, for facts that are only stored
    (the rank is not a stored column); ranking needs a second, column-pruned
    pass over the rollup to collect each pair's dates.
    """
    rollup = reportable_rollup(sources, grain, config, eligible)
    rows = l1_category_rows(sources, grain, config, rollup=rollup).withColumn("age", C.bug_age(config.as_of))
    if with_rank:
        rows = recency_rank(rows, dates_from=rollup)
    else:
        rows = rows.withColumn("rnk", F.lit(None).cast("int"))
    return rows.select(*built_fact_columns(grain))


def build_test_fact(sources: Sources, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 39-column test-grain fact."""
    return build_fact(sources, "test", config)


def build_scenario_fact(sources: Sources, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 38-column scenario-grain fact."""
    return build_fact(sources, "scenario", config)
