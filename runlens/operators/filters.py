"""Dashboard filters as Spark predicates.

A :class:`DashboardFilter` holds the user's selections.  Values inside one
dimension are ORed, dimensions are ANDed, and empty selections are ignored.
Each dimension is exposed separately so facet counts can apply every active
filter except their own.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG, ReportConfig
from runlens.functions.expressions import icontains

# Dimension name -> (column, grains it applies to).  ``release`` matches a
# release token inside the build version, ignoring ASCII case.
DIMENSIONS = {
    "release": ("build_version", ("test", "scenario")),
    "build_version": ("build_version", ("test", "scenario")),
    "automation_lob": ("automation_lob", ("test", "scenario")),
    "app_platform": ("app_platform", ("test", "scenario")),
    "os_version": ("os_version", ("test", "scenario")),
    "project_name": ("project_name", ("test", "scenario")),
    "project_category_name": ("project_category_name", ("test", "scenario")),
    "scenarioname": ("scenarioname", ("scenario",)),
    "test_case": ("test_case", ("test",)),
    "l1_category": ("l1_category", ("test",)),
}


def _clean(values) -> tuple[str, ...]:
    if values is None:
        return ()
    if isinstance(values, str):
        values = (values,)
    return tuple(v for v in values if v is not None and v != "")


@dataclass(frozen=True)
class DashboardFilter:
    """Selections of the dashboard; every field is optional."""

    start: dt.date | None = None
    end: dt.date | None = None
    release: tuple[str, ...] = ()
    build_version: tuple[str, ...] = ()
    automation_lob: tuple[str, ...] = ()
    app_platform: tuple[str, ...] = ()
    os_version: tuple[str, ...] = ()
    project_name: tuple[str, ...] = ()
    project_category_name: tuple[str, ...] = ()
    scenarioname: tuple[str, ...] = ()
    test_case: tuple[str, ...] = ()
    l1_category: tuple[str, ...] = ()

    def __post_init__(self):
        for f in fields(self):
            if f.name not in ("start", "end"):
                object.__setattr__(self, f.name, _clean(getattr(self, f.name)))

    @classmethod
    def default_window(cls, config: ReportConfig = DEFAULT_CONFIG, **selections) -> DashboardFilter:
        """The dashboard's default: the last ``window_days`` days up to as_of, inclusive."""
        return cls(start=config.window_start, end=config.as_of, **selections)

    def has_selection(self) -> bool:
        return any(getattr(self, d) for d in DIMENSIONS)

    def is_empty(self) -> bool:
        return self.start is None and self.end is None and not self.has_selection()


def date_bounds(flt: DashboardFilter, config: ReportConfig = DEFAULT_CONFIG) -> tuple[dt.date | None, dt.date | None]:
    """First and last day of the filter; with no dates but some other selection, the last 30 days (no last day)."""
    if flt.start is None and flt.end is None and flt.has_selection():
        return config.window_start, None
    return flt.start, flt.end


def date_predicate(flt: DashboardFilter, config: ReportConfig = DEFAULT_CONFIG) -> Column | None:
    """The filter's date bounds, both included."""
    start, end = date_bounds(flt, config)
    return None if start is None and end is None else _and([
        None if start is None else F.col("exe_date") >= F.lit(start),
        None if end is None else F.col("exe_date") <= F.lit(end),
    ])


def dimension_predicate(flt: DashboardFilter, dim: str) -> Column | None:
    """Predicate of one dimension's selection, or None when it is unset."""
    values = getattr(flt, dim)
    if not values:
        return None
    column = DIMENSIONS[dim][0]
    if dim == "release":
        out = None
        for token in values:
            t = icontains(column, token)
            out = t if out is None else (out | t)
        return out
    return F.col(column).isin(list(values))


def _and(preds) -> Column:
    out = None
    for p in preds:
        if p is not None:
            out = p if out is None else (out & p)
    return out if out is not None else F.lit(True)


def base_predicate(flt: DashboardFilter, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Conditions that always apply: some runs, and the date window."""
    return _and([F.col("no_of_runs") > F.lit(0), date_predicate(flt, config)])


def fact_predicate(flt: DashboardFilter, grain: str, config: ReportConfig = DEFAULT_CONFIG,
                   except_dim: str | None = None) -> Column:
    """All active conditions for a fact of ``grain``, optionally leaving one dimension out."""
    dims = [
        dimension_predicate(flt, d)
        for d, (_, grains) in DIMENSIONS.items()
        if grain in grains and d != except_dim
    ]
    return _and([base_predicate(flt, config), *dims])


def apply_filter(fact, flt: DashboardFilter, grain: str, config: ReportConfig = DEFAULT_CONFIG):
    """Rows of a stored fact under a dashboard filter."""
    return fact.where(fact_predicate(flt, grain, config))
