"""What a figure is made of: runs under the wrong ticket, runs counted twice, tests behind a change, bugs by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG, ReportConfig
from runlens.functions.expressions import trim_ws
from runlens.functions.lineage import checkpointed
from runlens.operators.facts import reportable, ticket_details
from runlens.operators.issues import issue_flags, normalised_ticket, ticket_resolution
from runlens.operators.runs import catalog_branches, runs_by_key
from runlens.sources.load import Sources

DAY_MICROS = 86_400_000_000
NO_PRIORITY = "none"


def _spans(changes: DataFrame, value: Column, present: DataFrame) -> DataFrame:
    """``(issue_id, value, since, until)``: what a field of an issue held from one change to the next.

    ``changes`` hold the value before each change, ``present`` has
    ``(issue_id, value)`` of today.  A null ``since`` or ``until`` is open.  Of
    changes at one instant the smallest value counts, NULL last.
    """
    old = changes.where(F.col("changed_at").isNotNull()).groupBy("issue_id", F.col("changed_at").alias("until")).agg(
        F.min(F.struct(value.isNull().alias("missing"), value.alias("value")))["value"].alias("value"))
    every = old.unionByName(present.withColumn("until", F.lit(None).cast("timestamp")))
    in_time = Window.partitionBy("issue_id").orderBy(F.col("until").asc_nulls_last())
    return every.withColumn("since", F.lag("until").over(in_time))


def misattributed_tickets(eligible: DataFrame, changelog: DataFrame, issues: DataFrame) -> DataFrame:
    """Runs per ticket and issue that are credited to the issue by mistake, or that it lacks.

    Reports credit a ticket to whoever had its key last or has it now.  Here
    each run is joined to the issue that owned the key when the run was made:
    the key's owners over time are a table no larger than the change log.
    """
    runs = eligible.where(trim_ws("ticket_id") != "").select(
        normalised_ticket("ticket_id").alias("ticket"), "run_id", F.timestamp_millis("created_at").alias("at")).distinct()
    renamed = changelog.where((F.col("field_name") == "Key") & F.col("old_value").isNotNull())
    owners = (
        _spans(renamed, trim_ws("old_value"), issues.select("issue_id", trim_ws("issue_key").alias("value")))
        .join(issues.select("issue_id", "created"), "issue_id")
        .select(F.col("value").alias("ticket"), "issue_id", F.greatest("created", "since").alias("since"), "until")
    )
    meant = checkpointed(runs.join(owners, "ticket").where(
        (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    ).select("ticket", "run_id", "at", "issue_id").distinct())
    tickets = meant.select("ticket").distinct().withColumnRenamed("ticket", "ticket_id")
    credited = ticket_resolution(tickets, changelog, issues).where(F.col("issue_id").isNotNull()).select(
        F.col("ticket_id").alias("ticket"), "issue_id")
    both = meant.withColumn("kind", F.lit("meant")).unionByName(
        meant.select("ticket", "run_id", "at").distinct().join(credited, "ticket").withColumn("kind", F.lit("credited")))
    one_sided = both.groupBy("ticket", "issue_id", "run_id", "at").agg(
        F.count(F.lit(1)).alias("kinds"), F.min("kind").alias("kind")).where(F.col("kinds") == 1)
    return (
        one_sided.groupBy("ticket", "issue_id").agg(
            *[F.count_distinct(F.when(F.col("kind") == kind, F.col("run_id"))).alias(name)
              for kind, name in (("credited", "wrong_runs"), ("meant", "missed_runs"))])
        .join(issues.select("issue_id", "issue_key"), "issue_id", "left")
        .select("ticket", "issue_id", "issue_key", "wrong_runs", "missed_runs")
    )


def overcounted_runs(eligible: DataFrame, sources: Sources, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day, the runs that reports count and why that is more than really ran.

    A run counts again for each catalog it is found in, each line of business,
    each copy with other values, and each tracker entry that its ticket leads to.
    Runs are summed up one by one before days are, so a busy day is no hot group.
    """
    branches = catalog_branches(eligible, sources.method_catalog, sources.case_catalog, sources.feature_catalog, config)
    counted = reportable(runs_by_key(branches, "test").distinct(), sources, "test", config)
    entries = ticket_details(sources, config).groupBy("t").agg(F.count(F.lit(1)).alias("entries")).where("entries > 1")
    # Rows without a ticket match nothing; the run id spreads them over the join's tasks.
    ticket = F.coalesce(normalised_ticket("bug_id"), F.concat(F.lit("\0"), "run_id"))
    per_run = (
        counted.withColumn("t", ticket).join(entries, "t", "left")
        .groupBy("exe_date", "run_id").agg(
            F.size(F.collect_set("method_type")).alias("catalogs"),
            F.size(F.collect_set(F.struct("method_type", "automation_lob"))).alias("lobs"),
            F.count(F.lit(1)).alias("versions"), F.sum(F.coalesce("entries", F.lit(1))).alias("published"))
    )
    return per_run.groupBy("exe_date").agg(
        F.sum("published").alias("published_runs"), F.count(F.lit(1)).alias("distinct_runs"),
        F.sum(F.col("catalogs") - 1).alias("both_catalogs"), F.sum(F.col("lobs") - F.col("catalogs")).alias("several_lobs"),
        F.sum(F.col("versions") - F.col("lobs")).alias("changed_copies"),
        F.sum(F.col("published") - F.col("versions")).alias("repeated_lookups"))


def pass_rate_drivers(test_fact: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """How much each test moved the overall pass rate between the last report window and the one before it.

    ``rate_effect`` is what the test's own pass rate did, ``mix_effect`` what
    running it more or less often did; all effects add up to the change.  There
    are no rows if either window has no runs.
    """
    length = dt.timedelta(days=config.window_days + 1)
    sums = []
    for name, shift in (("before", length), ("after", dt.timedelta())):
        inside = F.col("exe_date").between(F.lit(config.window_start - shift), F.lit(config.as_of - shift))
        sums += [F.coalesce(F.sum(F.when(inside, F.col(column))), F.lit(0)).alias(f"{kind}_{name}")
                 for column, kind in (("no_of_runs", "runs"), ("no_of_passed_runs", "passed"))]
    tests = checkpointed(
        test_fact.where((F.col("no_of_runs") > 0) & F.col("test_case").isNotNull()
                        & F.col("exe_date").between(F.lit(config.window_start - length), F.lit(config.as_of)))
        .groupBy("test_case").agg(*sums))
    total = tests.agg(*[F.sum(column).alias(column) for column in tests.columns[1:]]).first()
    if not total["runs_before"] or not total["runs_after"]:
        tests, overall = tests.limit(0), 0.0
    else:
        overall = 100 * total["passed_before"] / total["runs_before"]
    before, after = (F.try_divide(100 * F.col(f"passed_{name}"), F.col(f"runs_{name}")) for name in ("before", "after"))
    share_before, share_after = (F.col(f"runs_{name}") / F.lit(float(total[f"runs_{name}"] or 1)) for name in ("before", "after"))
    usual = F.coalesce(before, F.lit(overall))
    return tests.select(
        "test_case", "runs_before", "runs_after",
        F.round(F.coalesce(share_after * (after - usual), F.lit(0.0)), 6).alias("rate_effect"),
        F.round((share_after - share_before) * (usual - F.lit(overall)), 6).alias("mix_effect"))


def bug_backlog_history(issues: DataFrame, changelog: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open product bugs at the start of each day since the floor date, by the priority they had then, and those out of SLA.

    A bug adds one event when it enters a priority and one when it leaves it
    or is resolved.  Events are summed per day and then added up over the days,
    so the work grows with the changes, not with bugs times days.
    """
    sla = F.create_map(*[F.lit(x) for pair in config.sla_days_by_priority for x in pair])
    bugs = issue_flags(issues, config).where("pb_flag = 1")
    resolved = F.when(F.col("status") == "Closed", F.col("resolution_date"))
    bugs = bugs.where((F.col("status") != "Closed") | F.col("status").isNull() | F.col("resolution_date").isNotNull())
    spans = _spans(changelog.where(F.col("field_name") == "priority"), F.col("old_value"),
                   bugs.select("issue_id", F.col("priority").alias("value"))).join(
        bugs.select("issue_id", "created", resolved.alias("resolved")), "issue_id")

    def first_day(moment: Column) -> Column:
        """The first day that starts at the moment or later, as days since 1970."""
        return F.ceil(F.unix_micros(moment) / F.lit(DAY_MICROS)).cast("int")

    priority = F.when(sla[F.col("value")].isNotNull(), F.col("value")).otherwise(NO_PRIORITY)
    placed = spans.select(
        priority.alias("priority"), first_day(F.greatest("created", "since")).alias("enters"),
        first_day(F.least("resolved", "until")).alias("leaves"),
        (first_day(F.col("created")) + sla[F.col("value")] + 1).alias("late_from"),
    ).where(F.col("leaves").isNull() | (F.col("leaves") > F.col("enters")))
    late = F.greatest("enters", "late_from")
    is_late = F.col("late_from").isNotNull() & (F.col("leaves").isNull() | (F.col("leaves") > late))
    none = F.lit(0)
    events = placed.select("priority", F.inline(F.array(
        F.struct(F.col("enters").alias("day"), F.lit(1).alias("open"), none.alias("late")),
        F.struct(F.col("leaves").alias("day"), F.lit(-1).alias("open"), none.alias("late")),
        F.struct(F.when(is_late, late).alias("day"), none.alias("open"), F.lit(1).alias("late")),
        F.struct(F.when(is_late, F.col("leaves")).alias("day"), none.alias("open"), F.lit(-1).alias("late")),
    ))).where(F.col("day").isNotNull())
    first, last = ((day - dt.date(1970, 1, 1)).days for day in (config.floor_date, config.as_of))
    priorities = [name for name, _ in config.sla_days_by_priority] + [NO_PRIORITY]
    grid = issues.sparkSession.range(first, last + 1).select(
        F.col("id").cast("int").alias("day"), F.explode(F.array(*map(F.lit, priorities))).alias("priority"), none.alias("open"), none.alias("late"))
    daily = events.where(F.col("day") <= last).withColumn("day", F.greatest("day", F.lit(first))).unionByName(grid).groupBy(
        "priority", "day").agg(F.sum("open").alias("open"), F.sum("late").alias("late"))
    so_far = Window.partitionBy("priority").orderBy("day")
    return daily.select(F.date_from_unix_date("day").alias("day"), "priority", F.sum("open").over(so_far).alias("open_bugs"),
                        F.sum("late").over(so_far).alias("out_of_sla"))
