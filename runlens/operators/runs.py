"""Run-level operators: eligibility, catalog lookups and the distinct-run rollup.

Plan notes
----------
* The run filters are written against raw columns (``created_at`` in epoch
  milliseconds rather than a derived date) so Parquet receives them as pushed
  filters and skips row groups.
* ``test_executions`` grows with the data, so it is filtered first and joined
  without a hint; adaptive execution picks a broadcast only when the filtered
  side turns out small and splits skewed partitions otherwise.
* Catalogs are dimension tables.  They are broadcast only when their size is
  checked against ``spark.sql.autoBroadcastJoinThreshold`` by the optimizer,
  i.e. they are left unhinted as well.
* The rollup first reduces rows to distinct ``(keys, run_id)`` pairs (a
  shuffle spread over all key columns plus the run id, so no single group can
  overload one task), then counts per group with map-side partial
  aggregation.  A hot group therefore ships one partial count per map task.
  All five measures are derived from that one distinct count because each
  measure's condition depends only on grouping keys, so there is no
  ``Expand`` and no second distinct aggregation.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG, ReportConfig
from runlens.functions.expressions import (
    app_platform,
    contains_any,
    date_to_millis,
    trim_ws,
    utc_date_from_millis,
)
from runlens.sources.schemas import GRAIN_NAME, TEST_RUNS, rollup_keys

RUN_COLUMNS = [f.name for f in TEST_RUNS.fields]


def run_dimensions(runs: DataFrame) -> DataFrame:
    """Add ``exe_date`` (UTC date of ``created_at``) and ``app_platform`` (``APP PLATFORM``)."""
    return runs.select(
        *RUN_COLUMNS,
        utc_date_from_millis("created_at").alias("exe_date"),
        app_platform().alias("app_platform"),
    )


def created_between(runs: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Runs created from ``start`` to ``end`` (UTC days, both included; None: no bound), as bounds the scan can use."""
    if start is not None:
        runs = runs.where(F.col("created_at") >= F.lit(date_to_millis(start)))
    if end is not None:
        runs = runs.where(F.col("created_at") < F.lit(date_to_millis(end + dt.timedelta(days=1))))
    return runs


def recently_ingested(config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Ingested on or after as_of minus the look-back days (unparseable dates never match).

    The comparison as text, equal for dates in this form, is what the scan can skip old files by.
    """
    ingested = F.col("ingest_date")
    return (ingested >= F.lit(config.lookback_start.isoformat())) & (F.try_to_date(ingested) >= F.lit(config.lookback_start))


def recent_ingest(runs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Runs that were recently ingested."""
    return runs.where(recently_ingested(config))


def run_rules(config: ReportConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """What a reportable run must fulfil, by the reason given for runs that do not."""
    return {
        "not_final_retry": F.col("is_final_retry_group") == F.lit(True),
        "framework": F.col("framework_type") == F.lit(config.framework),
        "bundle": F.col("test_bundle_name").isin(list(config.bundles)),
        "evicted": F.lower(F.col("failure_category_l2")) != F.lit(config.evicted_l2),
        "too_old": F.col("created_at") >= F.lit(date_to_millis(config.floor_date)),
        "not_release": contains_any("build_version", config.release_tokens),
    }


def execution_rules(config: ReportConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """What the execution of a reportable run must fulfil, by the reason given otherwise."""
    return {
        "aborted": F.col("state").isNotNull() & (F.col("state") != F.lit(config.aborted_state)),
        "trigger": F.col("trigger_by") == F.lit(config.trigger),
    }


def eligible_runs(runs: DataFrame, executions: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Runs that qualify for reporting, with ``exe_date`` and ``app_platform`` added.

    Final retries of release builds in allowed bundles, run by appium in an
    automatically triggered execution that was not aborted, not evicted, on or
    after the floor date.  Repeated rows are kept.
    """
    r = runs.where(reduce(and_, run_rules(config).values()))
    e = executions.where(reduce(and_, execution_rules(config).values())).select("execution_id")
    return run_dimensions(r.join(e, "execution_id", "inner"))


def primary_branch(eligible: DataFrame, method_catalog: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible runs left-joined to the primary catalog on trimmed method name.

    Adds ``automation_lob``, ``scenarioname`` and ``method_type``; a method
    listed twice yields two rows.
    """
    cat = method_catalog.select(
        trim_ws("automation_name").alias("_cat_name"),
        F.col("scenario_name").alias("_cat_scenario"),
        F.col("lob").alias("_cat_lob"),
    )
    joined = eligible.withColumn("_run_name", trim_ws("test_method")).join(
        cat, F.col("_run_name") == F.col("_cat_name"), "left"
    )
    return joined.select(
        *eligible.columns,
        F.col("_cat_lob").alias("automation_lob"),
        F.col("_cat_scenario").alias("scenarioname"),
        F.lit(config.primary_tag).alias("method_type"),
    )


def secondary_branch(
    eligible: DataFrame,
    case_catalog: DataFrame,
    feature_catalog: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Recently ingested eligible runs left-joined to the secondary catalog.

    Only runs ingested within the look-back window take part.  The case
    catalog matches on trimmed name and lower-cased platform; the scenario's
    line of business comes from the feature catalog.
    """
    recent = recent_ingest(eligible, config)
    cases = case_catalog.select(
        trim_ws("automation_name").alias("_case_name"),
        F.lower(F.col("platform")).alias("_case_platform"),
        F.col("scenarioname").alias("_case_scenario"),
    )
    features = feature_catalog.select(
        F.col("feature").alias("_feature"), F.col("automation_lob").alias("_feature_lob")
    )
    joined = (
        recent.withColumn("_run_name", trim_ws("test_method"))
        .withColumn("_run_platform", F.lower(F.col("platform")))
        .join(
            cases,
            (F.col("_run_name") == F.col("_case_name")) & (F.col("_run_platform") == F.col("_case_platform")),
            "left",
        )
        .join(features, F.col("_case_scenario") == F.col("_feature"), "left")
    )
    return joined.select(
        *eligible.columns,
        F.col("_feature_lob").alias("automation_lob"),
        F.col("_case_scenario").alias("scenarioname"),
        F.lit(config.secondary_tag).alias("method_type"),
    )


def catalog_branches(
    eligible: DataFrame,
    method_catalog: DataFrame,
    case_catalog: DataFrame,
    feature_catalog: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Union of both catalog branches (no de-duplication: the branches differ in ``method_type``)."""
    return primary_branch(eligible, method_catalog, config).unionByName(
        secondary_branch(eligible, case_catalog, feature_catalog, config)
    )


def _measures(runs: Column) -> list[Column]:
    l1 = F.col("failure_category_l1")
    tr = F.col("failure_category_l1_triaged")
    passed = F.col("result") == F.lit("PASSED")
    dl = (F.lower(l1) == F.lit("infra_dl")) | (F.lower(tr) == F.lit("infra_dl"))
    masked = (l1 == F.lit("TC")) & (F.lower(tr) == F.lit("infra"))
    infra = (F.lower(l1) == F.lit("infra")) | masked

    def when(cond: Column) -> Column:
        return F.when(cond, runs).otherwise(F.lit(0)).cast("long")

    return [
        runs.cast("long").alias("no_of_runs"),
        when(passed).alias("no_of_passed_runs"),
        when(dl).alias("dl_failures"),
        when(infra).alias("no_of_infra_runs"),
        when(masked).alias("no_of_masked_infra_runs"),
    ]


def runs_by_key(branch_rows: DataFrame, grain: str) -> DataFrame:
    """Catalog-branch rows as the 17 rollup keys and the run id.

    At test grain the name key is the test method; at scenario grain it is
    the catalog scenario.
    """
    source = {GRAIN_NAME[grain]: "test_method" if grain == "test" else "scenarioname", "bug_id": "ticket_id"}
    return branch_rows.select(*[F.col(source.get(k, k)).alias(k) for k in rollup_keys(grain)], "run_id")


def rollup_runs(branch_rows: DataFrame, grain: str, with_run_list: bool | None = None) -> DataFrame:
    """Distinct-run counts per group of the 17 rollup keys.

    ``branch_rows`` are catalog-branch rows (see :func:`catalog_branches`).
    ``run_uuids`` (test grain by default) lists the
    group's run ids sorted, repeats kept.
    """
    if with_run_list is None:
        with_run_list = grain == "test"
    keys = rollup_keys(grain)
    per_run = runs_by_key(branch_rows, grain).groupBy(*keys, "run_id").agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.count(F.lit(1)).alias("_runs")]
    if with_run_list:
        aggs.append(
            F.collect_list(F.array_repeat(F.col("run_id"), F.col("_copies").cast("int"))).alias("_ids")
        )
    grouped = per_run.groupBy(*keys).agg(*aggs)
    out = [*[F.col(k) for k in keys]]
    if with_run_list:
        out.append(F.array_join(F.array_sort(F.flatten(F.col("_ids"))), ", ").alias("run_uuids"))
    out += _measures(F.col("_runs"))
    return grouped.select(*out)


def drop_lobs(df: DataFrame, lobs=DEFAULT_CONFIG.excluded_lobs) -> DataFrame:
    """Drop unreportable lines of business; a NULL LOB is dropped too."""
    return df.where(F.col("automation_lob").isNotNull() & ~F.col("automation_lob").isin(list(lobs)))


def drop_excluded(df: DataFrame, column: str, excluded_methods: DataFrame) -> DataFrame:
    """Remove rows whose ``column`` is in the exclusion list, with SQL ``NOT IN`` semantics.

    A NULL in the list removes every row, and a NULL value is removed unless
    the list is empty.  Spelled as an anti join and two checks of the list, so
    that Spark broadcasts the list only if it is small.
    """
    listed = excluded_methods.select(F.col("test_method").alias("_excluded"))
    is_empty = listed.agg(F.count(F.lit(1)) == 0).scalar()
    has_null = listed.agg(F.count_if(F.col("_excluded").isNull()) > 0).scalar()
    return df.join(listed, F.col(column) == F.col("_excluded"), "left_anti").where(
        is_empty | (F.col(column).isNotNull() & ~has_null))
