"""Which execution dates a refresh must rebuild, told by digests of what their rows are made from.

A stored fact keeps three small tables: a digest of the eligible runs of each
execution date, of the issue details behind each ticket, and of the catalog
and exclusion entries of each test method.  A later refresh computes them
anew, and only dates with another digest, or with runs of a changed ticket or
method, are rebuilt.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG, ReportConfig
from runlens.functions.expressions import trim_ws
from runlens.functions.lineage import checkpointed
from runlens.operators.facts import ISSUE_COLUMNS, ticket_details
from runlens.operators.issues import normalised_ticket
from runlens.operators.runs import eligible_runs, recently_ingested
from runlens.sources.load import Sources

INPUT_SCHEMAS = {
    "days": "exe_date date, digest string",
    "tickets": "name string, digest string",
    "methods": "name string, digest string",
}


def _digest(columns: list[str]) -> Column:
    """Aggregate that tells any two multisets of rows apart, whatever their order."""
    row = F.xxhash64(*columns, *[F.col(column).isNull() for column in columns])
    return F.concat_ws(":", F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(20,0)"))).alias("digest")


def ticket_digests(sources: Sources, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(name, digest)`` of the issue details behind each issue key, current or former."""
    return ticket_details(sources, config).groupBy(F.col("t").alias("name")).agg(_digest(ISSUE_COLUMNS))


def method_digests(sources: Sources) -> DataFrame:
    """``(name, digest)`` of what the catalogs and the exclusion list say about each test method."""
    primary = sources.method_catalog.select(
        trim_ws("automation_name").alias("name"), F.lit("primary").alias("kind"), F.col("scenario_name").alias("a"),
        F.col("lob").alias("b"), F.lit(None).cast("string").alias("c"))
    features = sources.feature_catalog.select(F.col("feature").alias("a"), F.col("automation_lob").alias("b"))
    secondary = sources.case_catalog.select(
        trim_ws("automation_name").alias("name"), F.lit("secondary").alias("kind"), F.col("scenarioname").alias("a"),
        F.lower("platform").alias("c")).join(features, "a", "left")
    excluded = sources.excluded_methods.select(
        trim_ws("test_method").alias("name"), F.lit("excluded").alias("kind"), F.col("test_method").alias("a"),
        F.lit(None).cast("string").alias("b"), F.lit(None).cast("string").alias("c"))
    return primary.unionByName(secondary).unionByName(excluded).groupBy("name").agg(_digest(["kind", "a", "b", "c"]))


def _changed(now: DataFrame, before: DataFrame) -> DataFrame:
    """Names whose digest is new, gone or different."""
    return now.unionByName(before).groupBy("name", "digest").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("name").distinct()


def lookup_key(name: Column) -> Column:
    """Join key of a run for a name; a run without one carries a hash, so that such runs, often most, don't meet in one task."""
    return F.struct(name.isNull().alias("spread"), F.coalesce(name, F.xxhash64("run_id").cast("string")).alias("name"))


def input_digests(
    sources: Sources, config: ReportConfig = DEFAULT_CONFIG, before: dict[str, DataFrame] | None = None
) -> tuple[dict[str, DataFrame], list[dt.date] | None]:
    """The digests of all inputs, and the dates on which they differ from ``before`` (None without it).

    Runs are read once and summed up per date; only changed names, not all
    tickets and methods, are looked up for them.  Settings, holidays and a NULL
    or missing exclusion list change whole dates, so they are part of the dates'
    digests.  The reporting day only decides which runs are recent.
    """
    now = {"tickets": checkpointed(ticket_digests(sources, config)), "methods": checkpointed(method_digests(sources))}
    excluded = sources.excluded_methods.agg(F.count(F.lit(1)) > 0, F.count_if(F.col("test_method").isNull()) > 0).first()
    settings = F.md5(F.lit(repr((replace(config, as_of=config.floor_date, store_root=None), *excluded))))
    runs = eligible_runs(sources.test_runs, sources.test_executions, config).withColumn("recent", recently_ingested(config))
    columns = [column for column in runs.columns if column != "exe_date"]
    touched = F.lit(False)
    if before is not None:
        for kind, name in (("tickets", normalised_ticket("ticket_id")), ("methods", trim_ws("test_method"))):
            names = _changed(now[kind], before[kind]).where(F.col("name").isNotNull()).select(
                F.struct(F.lit(False).alias("spread"), "name").alias(f"_{kind}"))
            runs = runs.join(names, lookup_key(name) == F.col(f"_{kind}"), "left")
            touched = touched | F.col(f"_{kind}").isNotNull()
    holidays = sources.holidays.select(F.try_to_date("holiday_date").alias("exe_date"), F.lit("holiday").alias("holiday")).distinct()
    days = checkpointed(
        runs.groupBy("exe_date").agg(_digest(columns), F.bool_or(touched).alias("touched"))
        .join(holidays, "exe_date", "left")
        .select("exe_date", F.concat_ws(":", "digest", settings, "holiday").alias("digest"), "touched"))
    now["days"] = days.drop("touched")
    if before is None:
        return now, None
    known = {row["exe_date"]: row["digest"] for row in before["days"].collect()}  # one row per day
    found = {row["exe_date"]: row for row in days.collect()}
    return now, sorted(
        day for day in known.keys() | found.keys()
        if day not in found or found[day]["touched"] or found[day]["digest"] != known.get(day))
