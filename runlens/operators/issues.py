"""Tracker-issue operators: ticket resolution, label flags and key history.

Tickets typed on runs are free text: they may be lower-cased, padded, a
former key of a renamed issue, or unknown.  They are resolved by matching the
upper-cased trimmed text against former keys (the change log's ``Key`` rows)
and current keys; a former key wins.

Labels are matched as case-sensitive substrings of the comma-joined label
list (not as array membership), with ``_`` acting as a one-character wildcard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG, ReportConfig
from runlens.functions.expressions import has_text, trim_ws

# Label substrings behind each classification flag.  Every flag except the
# framework flag additionally requires the automation label.
AUTOMATION_LABEL = "E2EAutomation"
FLAG_LABELS = {
    "pb_flag": ("#E2EProductBug", "E2EUserWorkFlowProductBug"),
    "ppb_flag": ("E2EPotentialPB",),
    "pfc_flag": ("E2EProductFlowChange", "E2EUserWorkFlowProductFlowChange", "#E2EMetesDelay"),
    "ts_flag": ("E2ETestScript",),
    "fw_flag": ("#E2EFramework",),
    "mi_flag": ("E2EMaskedInfra",),
    "infra_flag": ("E2EStudio", "E2EDeviceinfra", "E2E-EmulatorInfra", "E2ETestInfra", "Needs-CAP-Attention"),
}
FLAG_COLUMNS = tuple(FLAG_LABELS)
# Reproduction frequency labels, first match wins.
FREQUENCY_LABELS = (("#E2EAlways", "Always"), ("#E2EIntermittent", "Intermittent"), ("#E2EOneTime", "One time"))
# Kinds of product flow change, first match wins; anything else is "Others".
PFC_KIND_LABELS = (("#E2EPFC_Flowchange", "Flow Change"), ("#E2EPFC_Identifier", "Identifier"))
PFC_KIND_DEFAULT = "Others"


def _has(labels: Column, pattern: str) -> Column:
    return labels.like(f"%{pattern}%")


def _any(labels: Column, patterns: tuple[str, ...]) -> Column:
    out = _has(labels, patterns[0])
    for p in patterns[1:]:
        out = out | _has(labels, p)
    return out


def label_text(labels: str | Column = "labels") -> Column:
    """Labels joined by ``','``, skipping NULL elements; a NULL list gives NULL."""
    return F.array_join(F.col(labels) if isinstance(labels, str) else labels, ",")


def tracked_issues(issues: DataFrame, patterns=DEFAULT_CONFIG.tracked_label_patterns) -> DataFrame:
    """Issues whose comma-joined labels contain any tracked pattern; adds the joined text as ``_labels``."""
    with_text = issues.select("*", label_text("labels").alias("_labels"))
    return with_text.where(_any(F.col("_labels"), tuple(patterns)))


def issue_flags(issues: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tracked issues with seven 0/1 flags, a frequency and a flow-change kind."""
    L = F.col("_labels")
    automated = _has(L, AUTOMATION_LABEL)
    flags = []
    for name, pats in FLAG_LABELS.items():
        cond = _any(L, pats) if name == "fw_flag" else (_any(L, pats) & automated)
        flags.append(F.when(cond, F.lit(1)).otherwise(F.lit(0)).alias(name))
    freq = None
    for pat, value in FREQUENCY_LABELS:
        freq = F.when(_has(L, pat), F.lit(value)) if freq is None else freq.when(_has(L, pat), F.lit(value))
    kind = None
    for pat, value in PFC_KIND_LABELS:
        kind = F.when(_has(L, pat), F.lit(value)) if kind is None else kind.when(_has(L, pat), F.lit(value))
    return (
        tracked_issues(issues, config.tracked_label_patterns)
        .select(
            "issue_id", "issue_key", "project_id", "issue_type", "status", "priority", "created",
            "resolution_date", *flags, freq.alias("frequency"), kind.otherwise(F.lit(PFC_KIND_DEFAULT)).alias("pfc_kind"),
        )
    )


def former_keys(changelog: DataFrame) -> DataFrame:
    """Former issue keys: ``(key, issue_id)`` from change-log ``Key`` rows, repeats kept."""
    return changelog.where(F.col("field_name") == F.lit("Key")).select(
        trim_ws("old_value").alias("key"), F.col("issue_id")
    )


def current_keys(issues: DataFrame) -> DataFrame:
    """Current issue keys: ``(key, issue_id)`` with the key trimmed."""
    return issues.select(trim_ws("issue_key").alias("key"), F.col("issue_id"))


def normalised_ticket(c: str | Column) -> Column:
    """Upper-cased ticket text trimmed of whitespace, the form matched against issue keys."""
    return F.upper(trim_ws(c))


def resolve_tickets(tickets: DataFrame, changelog: DataFrame, issues: DataFrame) -> DataFrame:
    """Multiply each ticket by its former-key and current-key matches.

    ``tickets`` has one column ``t`` (normalised ticket text, distinct).  The
    result has ``t`` and ``issue_id``: one row per (former match x current
    match) pair, the former key's issue winning, and one row with NULL
    ``issue_id`` for a ticket matching nothing.  This is the exact row
    multiplication of two successive left joins, computed on distinct tickets
    so the large fact only joins once.
    """
    fk = former_keys(changelog).select(F.col("key").alias("_fk"), F.col("issue_id").alias("_former_id"))
    ck = current_keys(issues).select(F.col("key").alias("_ck"), F.col("issue_id").alias("_current_id"))
    return (
        tickets.join(fk, F.col("t") == F.col("_fk"), "left")
        .join(ck, F.col("t") == F.col("_ck"), "left")
        .select("t", F.coalesce(F.col("_former_id"), F.col("_current_id")).alias("issue_id"))
    )


def ticket_resolution(runs: DataFrame, changelog: DataFrame, issues: DataFrame) -> DataFrame:
    """Each distinct ticket text seen on runs and the issue ids it resolves to.

    If any former key matches, the rows are its distinct issue ids
    (``matched_by = 'former'``); otherwise the current key's distinct ids
    (``'current'``); otherwise, and for blank tickets, one row with NULL
    ``issue_id``.
    """
    tickets = (
        runs.where(F.col("ticket_id").isNotNull())
        .select("ticket_id")
        .distinct()
        .withColumn("t", normalised_ticket("ticket_id"))
    )
    fk = former_keys(changelog).where(F.col("key") != F.lit("")).select(F.col("key").alias("t"), "issue_id").distinct()
    ck = current_keys(issues).where(F.col("key") != F.lit("")).select(F.col("key").alias("t"), "issue_id").distinct()
    former = tickets.join(fk, "t", "inner").select("ticket_id", "issue_id", F.lit("former").alias("matched_by"))
    no_former = tickets.join(fk, "t", "left_anti")
    current = no_former.join(ck, "t", "inner").select("ticket_id", "issue_id", F.lit("current").alias("matched_by"))
    unmatched = no_former.join(ck, "t", "left_anti").select(
        "ticket_id", F.lit(None).cast("long").alias("issue_id"), F.lit(None).cast("string").alias("matched_by")
    )
    return former.unionByName(current).unionByName(unmatched)


def issue_key_history(issues: DataFrame, changelog: DataFrame) -> DataFrame:
    """Every key an issue has been known by.

    ``former_keys`` are the distinct, sorted, non-empty trimmed former keys;
    ``shared_keys`` counts those that are also the current key of another issue.
    """
    fk = (
        former_keys(changelog)
        .where(F.col("key") != F.lit(""))
        .select("issue_id", F.col("key").alias("former_key"))
        .distinct()
    )
    current = current_keys(issues).select(F.col("key").alias("_other_key"), F.col("issue_id").alias("_other_id"))
    # One flag per (issue, former key): does another issue currently use it?
    shared = (
        fk.join(current, F.col("former_key") == F.col("_other_key"), "left")
        .groupBy("issue_id", "former_key")
        .agg(F.max((F.col("_other_id").isNotNull() & (F.col("_other_id") != F.col("issue_id"))).cast("int")).alias("_shared"))
    )
    per_issue = shared.groupBy("issue_id").agg(
        F.array_sort(F.collect_list("former_key")).alias("former_keys"),
        F.sum("_shared").cast("int").alias("shared_keys"),
    )
    return issues.select("issue_id", trim_ws("issue_key").alias("current_key")).join(
        per_issue, "issue_id", "left"
    ).select(
        "issue_id",
        "current_key",
        F.coalesce(F.col("former_keys"), F.array().cast("array<string>")).alias("former_keys"),
        F.coalesce(F.col("shared_keys"), F.lit(0)).cast("int").alias("shared_keys"),
    )


def ticket_is_present(c: str | Column = "bug_id") -> Column:
    """A ticket text is present: neither NULL nor empty."""
    return has_text(c)
