"""Reporting-period parsing.

Submissions spell a month in many ways. Month-shaped text (YYYYMM, YYYY-MM,
M/YYYY) becomes the first day of that month; day-shaped text keeps its day.
Anything else, and any impossible date, is missing. The formats are guarded
by anchored patterns, so a value is only ever read by the one format it fits,
and nothing falls back to a cast (a cast would read '202413' as a year).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waitlens.functions.text import blank_if_null, col, utrim

# (anchored pattern, how to build the text handed to try_to_date, date format).
# Month-shaped texts first; they give the first day of the month.
MONTH_FORMATS = (
    (r"^[0-9]{6}$", lambda s: F.concat(s, F.lit("01")), "yyyyMMdd"),
    (r"^[0-9]{4}-[0-9]{2}$", lambda s: F.concat(s, F.lit("-01")), "yyyy-MM-dd"),
    (r"^[0-9]{1,2}/[0-9]{4}$", lambda s: F.concat(F.lit("1/"), s), "d/M/yyyy"),
)
# Day-shaped texts; they keep their day.
DAY_FORMATS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", lambda s: s, "yyyy-M-d"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", lambda s: s, "yyyy/M/d"),
    (r"^[0-9]{8}$", lambda s: s, "yyyyMMdd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", lambda s: s, "M/d/yyyy"),
    (r"^[A-Za-z]{3} [0-9]{4}$", lambda s: s, "MMM yyyy"),
    (r"^[A-Za-z]{4,9} [0-9]{4}$", lambda s: s, "MMMM yyyy"),
)
PERIOD_FORMATS = MONTH_FORMATS + DAY_FORMATS


def parse_period(c: str | Column) -> Column:
    """Date of a raw reporting-period text, or NULL when it does not parse."""
    s = utrim(blank_if_null(c))
    expr = None
    for pattern, prepare, fmt in PERIOD_FORMATS:
        parsed = F.try_to_date(prepare(s), fmt)
        expr = F.when(s.rlike(pattern), parsed) if expr is None else expr.when(s.rlike(pattern), parsed)
    return expr


def period_key(text: str | Column, period_date: str | Column) -> Column:
    """YYYYMM of the parsed date, or the trimmed raw text when it did not parse."""
    return F.coalesce(F.date_format(col(period_date), "yyyyMM"), utrim(blank_if_null(text)))


def month_start(period: str | Column) -> Column:
    """First day of the month of a YYYYMM period key (NULL for other text)."""
    p = col(period)
    return F.when(p.rlike(r"^[0-9]{6}$"), F.try_to_date(F.concat(p, F.lit("01")), "yyyyMMdd"))


def month_index(period: str | Column) -> Column:
    """Months since year 0 of a YYYYMM period key, for calendar-month arithmetic."""
    p = col(period)
    return F.substring(p, 1, 4).cast("int") * 12 + F.substring(p, 5, 2).cast("int") - 1


def period_of_index(idx: str | Column) -> Column:
    """YYYYMM text of a month index made by month_index."""
    i = col(idx)
    return F.concat(F.lpad(F.floor(i / 12).cast("string"), 4, "0"), F.lpad((F.pmod(i, F.lit(12)) + 1).cast("string"), 2, "0"))
