"""Data-quality audits of the sources.

They surface the inputs that silently distort the facts: catalog entries that
multiply counts, issues whose dates or fields break age and SLA reporting,
runs ingested several times, methods or tickets that match nothing, and runs
that arrive too late for the secondary branch's look-back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG, ReportConfig
from runlens.functions.expressions import trim_ws, utc_date_from_millis
from runlens.operators.issues import current_keys, former_keys, normalised_ticket
from runlens.operators.runs import drop_lobs, execution_rules, recently_ingested, run_rules
from runlens.sources.load import Sources
from runlens.sources.schemas import TEST_RUNS

# Priorities accepted by the SLA rules, exactly as written.
VALID_PRIORITIES = ("P0", "P1", "P2", "P3", "P4")
# Statuses that may legitimately carry a resolution date.
RESOLVED_STATUSES = ("Closed", "closed", "Resolved", "Won't Fix")


def _distinct_runs(cond: Column | None = None) -> Column:
    return F.count_distinct(F.when(cond, F.col("run_id")) if cond is not None else F.col("run_id")).cast("long")


def catalog_conflicts(method_catalog: DataFrame, case_catalog: DataFrame, feature_catalog: DataFrame) -> DataFrame:
    """Methods the catalogs map to more than one scenario or line of business."""
    primary = method_catalog.select(
        trim_ws("automation_name").alias("method"), F.col("scenario_name").alias("scenario"), F.col("lob").alias("lob")
    )
    features = feature_catalog.select(F.col("feature"), F.col("automation_lob"))
    secondary = case_catalog.join(features, case_catalog["scenarioname"] == features["feature"], "left").select(
        trim_ws("automation_name").alias("method"), F.col("scenarioname").alias("scenario"),
        F.col("automation_lob").alias("lob"),
    )
    mapped = primary.unionByName(secondary)
    counts = mapped.groupBy("method").agg(
        F.count_distinct("scenario").cast("long").alias("scenarios"),
        F.count_distinct("lob").cast("long").alias("lobs"),
    )
    return counts.where((F.col("scenarios") > 1) | (F.col("lobs") > 1))


def issue_quality_audit(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """One row per issue and failing field check."""
    known = projects.select(F.col("project_id").alias("_pid")).distinct()
    with_project = issues.join(known, issues["project_id"] == known["_pid"], "left")
    checks = {
        "resolved_before_created": F.col("resolution_date") < F.col("created"),
        "closed_without_resolution": (F.col("status") == F.lit("Closed")) & F.col("resolution_date").isNull(),
        "open_with_resolution": F.col("status").isNotNull()
        & ~F.col("status").isin(*RESOLVED_STATUSES)
        & F.col("resolution_date").isNotNull(),
        "unknown_project": F.col("_pid").isNull(),
        "bad_priority": F.col("priority").isNull() | ~F.col("priority").isin(*VALID_PRIORITIES),
        "no_labels": F.col("labels").isNull() | (F.size(F.col("labels")) == F.lit(0)),
    }
    entries = F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.coalesce(cond, F.lit(False)).alias("failed"))
        for name, cond in checks.items()
    ])
    return (
        with_project.select("issue_id", "issue_key", F.explode(entries).alias("c"))
        .where(F.col("c.failed"))
        .select("issue_id", "issue_key", F.col("c.check_name").alias("check_name"))
    )


def duplicate_run_audit(test_runs: DataFrame) -> DataFrame:
    """Run ids ingested more than once, with copies, distinct versions, ingest span and re-triage.

    A hash stands for the rest of each row, so only a few narrow columns are
    shuffled; it tells the versions of one run id apart.
    """
    cols = [f.name for f in TEST_RUNS.fields if f.name != "run_id"]
    version = F.xxhash64(*cols, *[F.col(c).isNull() for c in cols])
    versions = test_runs.groupBy(
        "run_id", "ingest_date", "failure_category_l1_triaged", version.alias("_version")
    ).agg(F.count(F.lit(1)).alias("_copies"))
    triage = F.struct("failure_category_l1_triaged")
    return versions.groupBy("run_id").agg(
        F.sum("_copies").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.min("ingest_date").alias("first_ingest"),
        F.max("ingest_date").alias("last_ingest"),
        (F.min(triage) != F.max(triage)).alias("retriaged"),
    ).where(F.col("copies") >= 2)


def uncataloged_methods(eligible: DataFrame, method_catalog: DataFrame, case_catalog: DataFrame) -> DataFrame:
    """Eligible test methods found in neither catalog (after trimming), which vanish from the facts."""
    names = (
        method_catalog.select(trim_ws("automation_name").alias("_name"))
        .unionByName(case_catalog.select(trim_ws("automation_name").alias("_name")))
        .distinct()
    )
    runs = eligible.where(F.col("test_method").isNotNull()).withColumn("_trimmed", trim_ws("test_method"))
    missing = runs.join(names, runs["_trimmed"] == names["_name"], "left_anti")
    return missing.groupBy("test_method").agg(
        _distinct_runs().alias("runs"),
        _distinct_runs(F.col("result") == F.lit("FAILED")).alias("failed_runs"),
        F.max("exe_date").alias("last_date"),
    )


def unknown_ticket_runs(eligible: DataFrame, changelog: DataFrame, issues: DataFrame) -> DataFrame:
    """Ticket texts on eligible runs that match no former or current issue key."""
    keys = former_keys(changelog).select("key").unionByName(current_keys(issues).select("key")).distinct()
    runs = eligible.withColumn("_t", normalised_ticket("ticket_id")).where(
        F.col("_t").isNotNull() & (F.col("_t") != F.lit(""))
    )
    unknown = runs.join(keys, runs["_t"] == keys["key"], "left_anti")
    return unknown.groupBy("ticket_id").agg(
        _distinct_runs().alias("runs"),
        _distinct_runs(F.col("result") == F.lit("FAILED")).alias("failed_runs"),
        F.min("exe_date").alias("first_date"),
        F.max("exe_date").alias("last_date"),
    )


DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parsed_ingest_date() -> Column:
    """``ingest_date`` as a date when written exactly as a real YYYY-MM-DD date, else NULL."""
    text = F.col("ingest_date")
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def late_arrivals(eligible: DataFrame, lookback_days: int = 4) -> DataFrame:
    """Distinct runs per ingestion delay in days, flagging delays beyond the look-back."""
    lagged = eligible.withColumn("_ingest", parsed_ingest_date()).where(F.col("_ingest").isNotNull())
    per_run = lagged.select(F.datediff("_ingest", "exe_date").cast("int").alias("lag_days"), "run_id").distinct()
    return per_run.groupBy("lag_days").agg(F.count(F.lit(1)).cast("long").alias("runs")).withColumn(
        "beyond_lookback", F.col("lag_days") > F.lit(lookback_days)
    )


def run_checks() -> list[tuple[str, Column]]:
    """Checks of a raw run row, in the order they apply; the first failure names the quarantine reason."""
    return [
        ("missing_run_id", F.col("run_id").isNull()),
        ("missing_execution_id", F.col("execution_id").isNull()),
        ("missing_created_at", F.col("created_at").isNull()),
        ("missing_ingest_date", F.col("ingest_date").isNull()),
        ("bad_ingest_date", parsed_ingest_date().isNull()),
    ]


def run_reject_reason() -> Column:
    """Name of the first failing validity check of a run row, or NULL when valid."""
    expr = None
    for name, cond in run_checks():
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


# Reasons for a run to be missing from the facts, in the order in which they are looked for.
UNREPORTED_REASONS = (
    "no_execution", "not_final_retry", "aborted", "framework", "trigger", "bundle", "evicted", "too_old",
    "not_release", "holiday", "excluded_method", "no_lob",
)


def run_outcomes(sources: Sources, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(run_id, run_date, reason)`` per raw run row: the first rule that keeps it out of the test fact, or ``reported``.

    The rules are those that the fact itself is built with.  Each lookup is
    reduced to distinct keys first, so no run row is multiplied.
    """
    def failing(rule: Column) -> Column:
        return ~F.coalesce(rule, F.lit(False))

    executions = sources.test_executions.select(
        F.col("execution_id").alias("_execution"), *[failing(rule).alias(name) for name, rule in execution_rules(config).items()])
    holidays = sources.holidays.select(F.try_to_date("holiday_date").alias("_holiday")).distinct()
    listed = sources.excluded_methods.select(F.col("test_method").alias("_excluded")).distinct()
    cases = drop_lobs(
        sources.case_catalog.join(sources.feature_catalog, F.col("scenarioname") == F.col("feature")), config.excluded_lobs
    ).select(trim_ws("automation_name").alias("_case"), F.lower("platform").alias("_case_platform")).distinct()
    methods = drop_lobs(sources.method_catalog.withColumnRenamed("lob", "automation_lob"), config.excluded_lobs).select(
        trim_ws("automation_name").alias("_method")).distinct()
    name = trim_ws("test_method")
    rows = (
        sources.test_runs
        .select("*", utc_date_from_millis("created_at").alias("run_date"),
                *[failing(rule).alias(reason) for reason, rule in run_rules(config).items()],
                F.coalesce(recently_ingested(config), F.lit(False)).alias("_recent"))
        .join(executions, F.col("execution_id") == F.col("_execution"), "left")
        .join(holidays, F.col("run_date") == F.col("_holiday"), "left")
        .join(listed, F.col("test_method") == F.col("_excluded"), "left")
        .join(methods, name == F.col("_method"), "left")
        .join(cases, (name == F.col("_case")) & (F.lower("platform") == F.col("_case_platform")), "left")
    )
    # As in SQL's NOT IN, a NULL in the list excludes every method, and any list excludes a NULL method.
    list_size = listed.agg(F.count(F.lit(1))).scalar()
    list_has_null = listed.agg(F.count_if(F.col("_excluded").isNull()) > 0).scalar()
    found = {
        "no_execution": F.col("_execution").isNull(),
        "holiday": F.col("_holiday").isNotNull(),
        "excluded_method": F.col("_excluded").isNotNull() | list_has_null
        | (F.col("test_method").isNull() & (list_size > 0)),
        "no_lob": F.col("_method").isNull() & ~(F.col("_recent") & F.col("_case").isNotNull()),
    }
    reason = F.coalesce(*[F.when(found[r] if r in found else F.col(r), F.lit(r)) for r in UNREPORTED_REASONS], F.lit("reported"))
    return rows.select("run_id", "run_date", reason.alias("reason"))


def unreported_runs(sources: Sources, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run rows and distinct runs per day and outcome, to explain runs that the dashboard lacks."""
    return run_outcomes(sources, config).groupBy("run_date", "reason").agg(
        F.count(F.lit(1)).alias("run_rows"), F.count_distinct("run_id").alias("runs"))
