"""Column expressions shared by the pipeline and the reports.

All of them are built from Spark's own functions so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by whitespace trimming of join keys: space, tab, line
# feed, carriage return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"

MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def col(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip all leading and trailing whitespace (``F.trim`` strips spaces only)."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def utc_date_from_millis(c: str | Column) -> Column:
    """Calendar date in UTC of an epoch-milliseconds value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col(c) / F.lit(MILLIS_PER_DAY)).cast("int"))


def date_to_millis(d: dt.date) -> int:
    """Epoch milliseconds of midnight UTC at the start of ``d``."""
    return int((dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) - _EPOCH).total_seconds()) * 1000


def date_to_micros(d: dt.date) -> int:
    """Epoch microseconds of midnight UTC at the start of ``d``."""
    return date_to_millis(d) * 1000


def app_platform(app_name: str | Column = "app_name", platform: str | Column = "platform") -> Column:
    """``UPPER(app) || ' ' || UPPER(platform)``; NULL when either part is NULL."""
    return F.concat(F.upper(col(app_name)), F.lit(" "), F.upper(col(platform)))


def contains_any(c: str | Column, needles: Iterable[str]) -> Column:
    """Case-sensitive OR of substring tests; NULL input gives NULL (never true)."""
    c = col(c)
    out = None
    for n in needles:
        t = c.contains(n)
        out = t if out is None else (out | t)
    return out if out is not None else F.lit(False)


def icontains(c: str | Column, term: str) -> Column:
    """Substring test ignoring the case of A to Z alone; all characters of ``term`` are literal."""
    return col(c).rlike("(?i)" + re.escape(term))


def first_token(c: str | Column, tokens: Iterable[str], default: str) -> Column:
    """First token contained in ``c``, else ``default`` (also for NULL input)."""
    c = col(c)
    expr = None
    for t in tokens:
        expr = F.when(c.contains(t), F.lit(t)) if expr is None else expr.when(c.contains(t), F.lit(t))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def _trunc_div(n: Column, d: int) -> Column:
    """Integer division of a long by a positive constant, truncated toward zero, exactly."""
    pos = (n - F.pmod(n, F.lit(d))) / F.lit(d)
    neg = -(((-n) - F.pmod(-n, F.lit(d))) / F.lit(d))
    return F.when(n >= 0, pos).otherwise(neg).cast("long")


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole days between two timestamps, truncated toward zero; NULL if either is NULL."""
    diff = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return _trunc_div(diff, MICROS_PER_DAY)


def micros_literal_ts(d: dt.date) -> Column:
    """Timestamp literal for midnight UTC at the start of ``d``."""
    return F.timestamp_micros(F.lit(date_to_micros(d)))


def rate(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``100 * num / den`` rounded half up to ``places`` decimals, computed in integers.

    Returns 0.0 when ``den`` is 0 or NULL.  Integer arithmetic keeps the result
    identical across engines (``round`` on doubles differs in the last digit).
    """
    scale = 10 ** places
    n = col(num).cast("long")
    d = F.when(col(den).cast("long") > 0, col(den).cast("long"))
    numer = n * F.lit(200 * scale) + d
    denom = d * F.lit(2)
    q = (numer - F.pmod(numer, denom)) / denom
    return F.coalesce(q.cast("long").cast("double") / F.lit(float(scale)), F.lit(0.0))


def ceil_div(n: str | Column, d: int) -> Column:
    """``ceil(n / d)`` for a non-negative long and a positive constant."""
    n = col(n).cast("long")
    return ((n + F.lit(d - 1) - F.pmod(n + F.lit(d - 1), F.lit(d))) / F.lit(d)).cast("long")


def is_blank_or_null(c: str | Column) -> Column:
    """NULL or the empty text."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def has_text(c: str | Column) -> Column:
    """Neither NULL nor the empty text."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def calendar_age(c: str | Column, as_of: dt.date) -> Column:
    """Calendar days from a ``YYYY-MM-DD`` text date to ``as_of``; NULL when missing or unparseable."""
    return F.datediff(F.lit(as_of), F.try_to_date(col(c), "yyyy-MM-dd"))


def format_percent(c: str | Column, places: int = 2) -> Column:
    """A rate as display text ending in ``%`` (for example ``84.54%``)."""
    return F.format_string(f"%.{places}f%%", col(c))
