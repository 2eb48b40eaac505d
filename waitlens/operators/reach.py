"""How many hospitals submitted over any range of days, from one stored sketch per arrival day.

A day's sketch has a bounded size whatever the day's rows, and sketches merge, so
a range costs its days, not its rows. A new day adds one row to the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.operators.cleaning import staged_raw_rows

c = F.col

# A sketch has 2^12 registers: a relative error of about 1.6%.
SKETCH_BITS = 12


def daily_hospital_sketches(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """One sketch of the hospitals heard from per arrival day: `arrival_date`, `hospitals`.

    Blank hospitals and rows without an arrival time are left out.
    """
    rows = staged_raw_rows(raw, aliases).filter(c("received_at").isNotNull())
    return rows.groupBy(c("received_at").cast("date").alias("arrival_date")).agg(
        F.hll_sketch_agg("hospital_key", F.lit(SKETCH_BITS)).alias("hospitals")
    )


def hospitals_heard_from(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct hospitals in each of `ranges` (`first_day`, `last_day`, both included; other columns pass).

    A range without arrivals has 0 hospitals.
    """
    names = ranges.columns
    days = ranges.filter(c("first_day") <= c("last_day")).distinct()
    days = days.withColumn("arrival_date", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(sketches, "arrival_date", "left").groupBy(*names).agg(F.hll_union_agg("hospitals").alias("hospitals"))
    return merged.select(*names, F.coalesce(F.hll_sketch_estimate("hospitals"), F.lit(0)).cast("long").alias("hospitals_estimate"))


def trailing_ranges(sketches: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """For every month with arrivals, the ranges of so many `days` that end on its last day."""
    months = sketches.select(F.last_day("arrival_date").alias("last_day")).distinct()
    ranges = months.withColumn("days", F.explode(F.array(*map(F.lit, lengths))))
    return ranges.select("days", F.date_sub("last_day", c("days") - 1).alias("first_day"), "last_day")
