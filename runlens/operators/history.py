"""What happened to runs, tickets and results over time: triage latency, reopened bugs, retries and restated days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.expressions import rate, trim_ws, whole_days
from runlens.functions.graph import connected_components
from runlens.functions.lineage import checkpointed
from runlens.operators.issues import normalised_ticket, ticket_resolution


def _failed(eligible: DataFrame) -> DataFrame:
    return eligible.where(F.col("result") == F.lit("FAILED"))


def _ticketed(runs: DataFrame) -> DataFrame:
    return runs.where(trim_ws("ticket_id") != F.lit(""))


def time_to_triage(eligible: DataFrame, changelog: DataFrame, issues: DataFrame) -> DataFrame:
    """Per ticket, the days from the first failure of its tests to the first failed run that carries it.

    Ticket texts that lead to the same issue are one ticket; a text that leads
    to none stands for itself.  Runs are reduced to their earliest time per
    ticket text and test before any join, so a ticket or test with very many
    runs costs one row per task.
    """
    failed = _failed(eligible)
    carried = _ticketed(failed).groupBy("ticket_id", "test_method").agg(F.min("created_at").alias("_ticketed"))
    names = issues.select("issue_id", "issue_key").distinct()
    tickets = ticket_resolution(carried, changelog, issues).join(names, "issue_id", "left").select(
        "ticket_id", "issue_id",
        F.when(F.col("issue_id").isNull(), normalised_ticket("ticket_id")).otherwise(F.col("issue_key")).alias("ticket"),
    )
    tests = failed.where(F.col("test_method").isNotNull()).groupBy("test_method").agg(F.min("created_at").alias("_failed"))
    return (
        carried.join(tickets, "ticket_id").join(tests, "test_method", "left")
        .groupBy("issue_id", "ticket")
        .agg(F.timestamp_millis(F.min(F.least("_ticketed", "_failed"))).alias("first_failed_at"),
             F.timestamp_millis(F.min("_ticketed")).alias("first_ticketed_at"))
        .withColumn("days_to_triage", whole_days("first_failed_at", "first_ticketed_at"))
    )


def recurring_closed_tickets(eligible: DataFrame, changelog: DataFrame, issues: DataFrame) -> DataFrame:
    """Closed issues that failed runs still carry after the resolution, as candidates for reopening."""
    carried = _ticketed(_failed(eligible)).select("ticket_id", "run_id", "test_method", "created_at")
    closed = issues.where((F.col("status") == F.lit("Closed")) & F.col("resolution_date").isNotNull()).select(
        "issue_id", "issue_key", "resolution_date").distinct()
    tickets = ticket_resolution(carried, changelog, issues).join(closed, "issue_id").drop("matched_by")
    later = carried.withColumn("_at", F.timestamp_millis("created_at")).join(tickets, "ticket_id").where(
        F.col("_at") > F.col("resolution_date"))
    return later.groupBy("issue_id", "issue_key", "resolution_date").agg(
        F.count_distinct("run_id").alias("failed_runs"),
        F.count_distinct("test_method").alias("tests"),
        F.min("_at").alias("first_failure"),
        F.max("_at").alias("last_failure"),
    ).withColumn("days_to_recur", whole_days("resolution_date", "first_failure"))


def retry_recovery(test_runs: DataFrame, run_retries: DataFrame) -> DataFrame:
    """Per test of the first run: how many retry chains it started and how many failures a re-run rescued.

    Runs linked by retries, directly or through others, form one chain.  A
    link to itself or to a run that is not in ``test_runs`` is ignored.  Of a
    run's copies the last ingested one counts.  Only runs that have a link are
    grouped, and a chain is reduced to its first and last run without being
    collected.  Links are followed by short numbers instead of run ids, since
    every round of the search shuffles them.
    """
    links = run_retries.where(F.col("run_id") != F.col("retried_run_id")).select("run_id", "retried_run_id").distinct()
    linked = links.select("run_id").union(links.select("retried_run_id")).distinct()
    copies = checkpointed(
        test_runs.join(linked, "run_id", "left_semi").groupBy("run_id")
        .agg(F.max(F.struct("ingest_date", "created_at", "result", "test_method")).alias("_copy"))
        .select(F.monotonically_increasing_id().alias("number"),
                "run_id", "_copy.created_at", "_copy.result", "_copy.test_method")
    )
    known = links.join(copies.select("run_id", "number"), "run_id").join(
        copies.select(F.col("run_id").alias("retried_run_id"), F.col("number").alias("retried_number")), "retried_run_id")
    members = connected_components(known.select("number", "retried_number"))
    run = F.struct("created_at", "run_id", "result", "test_method")
    chains = copies.join(members.withColumnRenamed("node", "number"), "number").groupBy("component").agg(
        F.count(F.lit(1)).alias("_runs"), F.min(run).alias("_first"), F.max(run).alias("_last"))

    def passed(end: str) -> Column:
        return F.col(f"{end}.result").eqNullSafe(F.lit("PASSED"))

    return chains.groupBy(F.col("_first.test_method").alias("test_method")).agg(
        F.count(F.lit(1)).alias("chains"),
        F.sum("_runs").alias("attempts"),
        F.max("_runs").alias("longest_chain"),
        F.count_if(~passed("_first")).alias("failed_first"),
        F.count_if(~passed("_first") & passed("_last")).alias("recovered"),
    ).withColumn("recovery_rate", rate("recovered", "failed_first"))


def restated_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days and lines of business whose fact rows differ between two states of the test fact.

    Both states are compared as multisets in one grouping over all columns,
    where equal rows cancel out.
    """
    columns = after.columns
    states = before.select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        after.select(*columns, F.lit(0).alias("_before"), F.lit(1).alias("_after")))
    rows = states.groupBy(*columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))

    def total(measure: str, state: str) -> Column:
        return F.coalesce(F.sum(F.col(measure) * F.col(state)), F.lit(0)).cast("long")

    return rows.groupBy("exe_date", "automation_lob").agg(
        total("no_of_runs", "_before").alias("runs_before"),
        total("no_of_runs", "_after").alias("runs_after"),
        total("no_of_passed_runs", "_before").alias("passed_before"),
        total("no_of_passed_runs", "_after").alias("passed_after"),
        F.sum(F.greatest(F.col("_before") - F.col("_after"), F.lit(0))).alias("rows_removed"),
        F.sum(F.greatest(F.col("_after") - F.col("_before"), F.lit(0))).alias("rows_added"),
    ).where((F.col("rows_removed") > 0) | (F.col("rows_added") > 0))
