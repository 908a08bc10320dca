"""All dashboard datasets under one filter.

The datasets are lazy DataFrames over the same two filtered facts; callers
that render several of them should persist the filtered facts first so the
stored snapshots are scanned once per dashboard load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG, ReportConfig
from runlens.operators import facets, reports
from runlens.operators.filters import DashboardFilter, apply_filter


def dashboard_datasets(test_fact: DataFrame, scenario_fact: DataFrame, flt: DashboardFilter,
                       config: ReportConfig = DEFAULT_CONFIG, scenario_page: int = 1, test_page: int = 1,
                       bug_page: int = 1, per_page: int = 10) -> dict[str, DataFrame]:
    """Facets, KPIs, breakdowns, scenario and test pages, bug report page and name lists."""
    test_rows = apply_filter(test_fact, flt, "test", config)
    scenario_rows = apply_filter(scenario_fact, flt, "scenario", config)
    return {
        "facets": facets.cross_filtered_facets(test_fact, scenario_fact, flt, config),
        "kpis": reports.kpi_summary(test_rows, scenario_rows),
        "pass_rate_by_lob": reports.pass_rate_by(test_rows, scenario_rows, "automation_lob"),
        "pass_rate_by_app_platform": reports.pass_rate_by(test_rows, scenario_rows, "app_platform"),
        "scenarios": reports.scenario_breakdown_page(reports.breakdown(scenario_rows, "scenarioname"),
                                                     scenario_page, per_page),
        "tests": reports.test_breakdown_page(reports.breakdown(test_rows, "test_case"), test_page, per_page),
        "bugs": reports.bug_report_page(reports.bug_report(test_rows, config), bug_page, per_page),
        "scenario_names": reports.distinct_names(scenario_rows, "scenarioname"),
        "test_names": reports.distinct_names(test_rows, "test_case"),
    }


def stack_datasets(datasets: dict[str, DataFrame]) -> DataFrame:
    """One DataFrame of ``(dataset, row)`` with each row rendered as JSON, for a single response."""
    parts = [df.select(F.lit(name).alias("dataset"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in datasets.items()]
    return reduce(DataFrame.unionByName, parts)
