"""Dashboard measures as aggregate expressions.

Each function returns a Column to use in `agg`, so a measure works under any
filter and any grouping, and several measures share one pass over the data.
Division uses `try_divide`, which gives NULL instead of failing on zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waitlens import config
from waitlens.functions.text import col


def _paired(value: str | Column, weight: str | Column) -> Column:
    v, w = col(value), col(weight)
    return v.isNotNull() & w.isNotNull()


def weighted_sum(value: str | Column, weight: str | Column) -> Column:
    """Sum of value x weight over rows with both present (NULL when there is none)."""
    return F.sum(col(value) * col(weight))


def weighted_avg_paired(value: str | Column, weight: str | Column) -> Column:
    """Weighted mean over rows that have both value and weight; NULL when none or the weights sum to 0."""
    both = _paired(value, weight)
    return F.try_divide(F.sum(F.when(both, col(value) * col(weight))), F.sum(F.when(both, col(weight))))


def paired_count(value: str | Column, weight: str | Column) -> Column:
    return F.count_if(_paired(value, weight))


def weighted_avg_all_weights(value: str | Column, weight: str | Column) -> Column:
    """Weighted mean whose denominator also counts the weight of rows with no value."""
    return F.try_divide(weighted_sum(value, weight), F.sum(col(weight)))


def trend_weighted_sum(value: str | Column, weight: str | Column) -> Column:
    """Sum of value x weight with an all-missing group counting as 0, as the trend line draws it."""
    return F.coalesce(weighted_sum(value, weight), F.lit(0.0))


def trend_weight_sum(weight: str | Column) -> Column:
    return F.coalesce(F.sum(col(weight)), F.lit(0.0))


def mean_of(value: str | Column) -> Column:
    """Unweighted mean skipping NULLs."""
    return F.avg(col(value))


def over_count(value: str | Column, threshold: float = config.LOW_URGENCY_THRESHOLD) -> Column:
    return F.count_if(col(value) > F.lit(threshold))


def over_share_all(value: str | Column, threshold: float = config.LOW_URGENCY_THRESHOLD) -> Column:
    """Share of all rows above the threshold; a missing value counts as not over (0-1 scale)."""
    return F.try_divide(over_count(value, threshold), F.count(F.lit(1)))


def over_share_reported(value: str | Column, threshold: float = config.LOW_URGENCY_THRESHOLD) -> Column:
    """Share of rows with a value that are above the threshold; NULL (not 0) when none is over."""
    return F.try_divide(F.nullif(over_count(value, threshold), F.lit(0)), F.count(col(value)))


def gap_to_target(value: str | Column, target: float = config.ADMITTED_TARGET, skip_null: bool = False) -> Column:
    """Mean of value - target; by default a missing value counts as 0 and so contributes -target."""
    v = col(value) if skip_null else F.coalesce(col(value), F.lit(0.0))
    return F.avg(v - F.lit(target))
