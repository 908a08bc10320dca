"""Failure classification of fact rows.

The rules are ordered ``CASE`` chains: the first true arm wins and a
comparison with NULL is never true.  NULL, the empty text and ``'NA'`` are
three different values here and are never normalised into one another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG, ReportConfig
from runlens.functions.expressions import has_text, is_blank_or_null, micros_literal_ts, whole_days

NA = "NA"

# Failure types named by bug_type, and those carried over into l1_category.
PRODUCT_BUGS = "Product Bugs"
POTENTIAL_PRODUCT_BUGS = "Potential Product Bugs"
PRODUCT_FLOW_CHANGES = "Product Flow Changes"
TEST_SCRIPT_FAILURES = "Test Script Failures"
MASKED_INFRA = "Masked Infra"
FRAMEWORK_TICKETS = "Framework Tickets"
NOT_TRIAGED = "Not triaged"
OTHERS = "Others"
INFRA = "Infra"
UNCLASSIFIED = "Unclassified"
DL_FAILURES = "DL Failures"


def _flag(name: str) -> Column:
    return F.col(name) == F.lit(1)


def bug_type(no_of_infra_runs: str = "no_of_infra_runs") -> Column:
    """First-match failure type from issue flags, run result and ticket presence."""
    clean = F.col(no_of_infra_runs) == F.lit(0)
    failed = F.col("result") == F.lit("FAILED")
    return (
        F.when(_flag("pb_flag") & clean, F.lit(PRODUCT_BUGS))
        .when(_flag("ppb_flag") & clean, F.lit(POTENTIAL_PRODUCT_BUGS))
        .when(_flag("pfc_flag") & clean, F.lit(PRODUCT_FLOW_CHANGES))
        .when(_flag("ts_flag") & clean & (F.lower(F.col("issue_type")) == F.lit("bug")), F.lit(TEST_SCRIPT_FAILURES))
        .when(_flag("mi_flag"), F.lit(MASKED_INFRA))
        .when(_flag("fw_flag"), F.lit(FRAMEWORK_TICKETS))
        .when(failed & is_blank_or_null("bug_id") & clean, F.lit(NOT_TRIAGED))
        .when(failed & has_text("bug_id") & clean & (F.col("infra_flag") == F.lit(0)), F.lit(OTHERS))
        .otherwise(F.lit(NA))
    )


def pb_bug_type() -> Column:
    """How often a product bug reproduces, or ``'NA'``."""
    return F.when(_flag("pb_flag") & F.col("frequency").isNotNull(), F.col("frequency")).otherwise(F.lit(NA))


def pfc_bug_type() -> Column:
    """Kind of product flow change, or ``'NA'``."""
    return F.when(_flag("pfc_flag"), F.col("pfc_kind")).otherwise(F.lit(NA))


def occurence() -> Column:
    """Frequency of a product bug or flow change, else the empty text (stored spelling)."""
    return F.when(
        (_flag("pb_flag") | _flag("pfc_flag")) & F.col("frequency").isNotNull(), F.col("frequency")
    ).otherwise(F.lit(""))


def classify(df: DataFrame) -> DataFrame:
    """Add ``bug_type``, ``pb_bug_type``, ``pfc_bug_type`` and ``occurence``."""
    return df.select("*", bug_type().alias("bug_type"), pb_bug_type().alias("pb_bug_type"),
                     pfc_bug_type().alias("pfc_bug_type"), occurence().alias("occurence"))


def l1_category() -> Column:
    """Final failure category, one of ten values, from the classified columns."""
    l1 = F.col("failure_category_l1")
    tr = F.col("failure_category_l1_triaged")
    bt = F.col("bug_type")
    low_l1, low_tr = F.lower(l1), F.lower(tr)
    carried = (PRODUCT_BUGS, PRODUCT_FLOW_CHANGES, POTENTIAL_PRODUCT_BUGS, TEST_SCRIPT_FAILURES, FRAMEWORK_TICKETS)
    return (
        F.when((bt == F.lit(NA)) & (F.col("pb_bug_type") != F.lit(NA)), F.lit(PRODUCT_BUGS))
        .when((bt == F.lit(NA)) & (F.col("pfc_bug_type") != F.lit(NA)), F.lit(PRODUCT_FLOW_CHANGES))
        .when(l1.isin("INFRA", "infra"), F.lit(INFRA))
        .when((low_l1 == F.lit("tc")) & (low_tr == F.lit("infra")), F.lit(MASKED_INFRA))
        .when(bt.isin(*carried), bt)
        .when((bt == F.lit(OTHERS)) & (low_l1 != F.lit("infra_dl")) & (low_tr != F.lit("infra_dl")), F.lit(UNCLASSIFIED))
        .when((bt == F.lit(OTHERS)) & (low_l1 == F.lit("tc")), F.lit(UNCLASSIFIED))
        .when((bt == F.lit(NA)) & (low_l1 == F.lit("tc")) & (tr == F.lit("")), F.lit(UNCLASSIFIED))
        .when((bt == F.lit(MASKED_INFRA)) & (low_l1 == F.lit("tc")) & ~low_tr.isin("infra", "infra_dl"), F.lit(UNCLASSIFIED))
        .when((low_l1 == F.lit("infra_dl")) | (low_tr == F.lit("infra_dl")), F.lit(DL_FAILURES))
        .when(F.col("result") == F.lit("FAILED"), F.lit(UNCLASSIFIED))
        .otherwise(F.lit(NA))
    )


def bug_age(as_of: dt.date, status: str = "status", created: str = "bug_creation_date",
            resolved: str = "bug_resolution_date") -> Column:
    """Whole days from creation to resolution if ``Closed``, else to midnight UTC of ``as_of``."""
    end = F.when(F.col(status) == F.lit("Closed"), F.col(resolved)).otherwise(micros_literal_ts(as_of))
    return whole_days(F.col(created), end)


def sla_days(config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Allowed days for a ticket: by priority for product bugs and infra, fixed for flow changes."""
    by_priority = (F.col("bug_type") == F.lit(PRODUCT_BUGS)) | F.col("l1_category").isin(INFRA, MASKED_INFRA)
    expr = None
    for prio, days in config.sla_days_by_priority:
        cond = by_priority & (F.col("priority") == F.lit(prio))
        expr = F.when(cond, F.lit(days)) if expr is None else expr.when(cond, F.lit(days))
    return expr.when(F.col("bug_type") == F.lit(PRODUCT_FLOW_CHANGES), F.lit(config.sla_days_flow_change)).otherwise(
        F.lit(None).cast("int")
    )


def out_of_sla(age: str | Column = "age", sla: str | Column = "sla_days") -> Column:
    """``'Y'`` when age exceeds the SLA; NULL age or SLA gives ``'N'``."""
    a = F.col(age) if isinstance(age, str) else age
    s = F.col(sla) if isinstance(sla, str) else sla
    return F.when(a > s, F.lit("Y")).otherwise(F.lit("N"))
