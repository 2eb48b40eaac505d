"""Numeric coercion of submitted text.

Spark's cast is too lenient for hand-typed numbers: it reads '1.5d' as 1.5,
hexadecimal floats and 'nan'. Only plain decimal text (optionally with an
exponent) is converted; everything else is missing, never NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waitlens.functions.text import blank_if_null, col, utrim

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coerce_number(c: str | Column) -> Column:
    """Double from trimmed decimal text, NULL for blank or junk."""
    s = utrim(blank_if_null(c))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_percent(c: str | Column) -> Column:
    """Percent on the 0-100 scale: every '%' removed first, no rescaling."""
    return coerce_number(F.replace(blank_if_null(c), F.lit("%"), F.lit("")))


def within(c: str | Column, lo: float, hi: float) -> Column:
    """The value when it lies in [lo, hi], else NULL (the row is kept)."""
    v = col(c)
    return F.when(v.between(F.lit(lo), F.lit(hi)), v)


def is_blank(c: str | Column) -> Column:
    """NULL or only white space."""
    return utrim(blank_if_null(c)) == F.lit("")
