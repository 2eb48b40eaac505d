"""Dimensional model built from staging: three dimensions, the fact and the wide mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waitlens import config
from waitlens.operators.dedupe import fact_order, keep_best

c = F.col

_TYPES = {"period_date": T.DateType(), "avg_hours": T.DoubleType(), "patient_volume": T.DoubleType(),
          "pct_within_target": T.DoubleType(), "target_hours": T.DoubleType(), "over_target_flag": T.IntegerType()}
STAGING_SCHEMA = T.StructType([T.StructField(n, _TYPES.get(n, T.StringType()), True) for n in config.STAGING_COLUMNS])
FACT_SCHEMA = T.StructType([T.StructField(n, _TYPES.get(n, T.StringType()), True) for n in config.FACT_COLUMNS])
MART_SCHEMA = T.StructType(
    [T.StructField(n, T.DateType() if n == "period_date" else T.StringType(), True) for n in config.MART_GROUP]
    + [T.StructField(m[0], T.DoubleType(), True) for m in config.MART_MEASURES]
)


def valid_key_rows(staging: DataFrame) -> DataFrame:
    """Rows that can enter the fact: parsed period, present code and key.

    A blank or unknown indicator code passes, as it is not missing.
    """
    return staging.filter(c("period_date").isNotNull() & c("indicator_code").isNotNull() & c("hospital_key").isNotNull())


def over_target_flag(value: str = "avg_hours", target: str = "target_hours"):
    """1 when the value is strictly above its own target, 0 otherwise (also when either is missing)."""
    return F.when(c(value).isNotNull() & c(target).isNotNull() & (c(value) > c(target)), 1).otherwise(0).cast("int")


def fact_table(staging: DataFrame) -> DataFrame:
    """Best submission per (hospital, period, indicator), flagged when above target."""
    best = keep_best(valid_key_rows(staging), config.FACT_KEY, fact_order())
    return best.select(*[c(x) for x in config.STAGING_COLUMNS], over_target_flag().alias("over_target_flag"))


def mart_table(fact: DataFrame) -> DataFrame:
    """One wide row per hospital-month: hours, volume and percent per indicator.

    Conditional MAX keeps this one hash aggregation (partial on the map side)
    instead of the two shuffles of a listed-values pivot.
    """
    measures = [
        F.max(F.when(c("indicator_code") == code, c(src))).cast("double").alias(out) for out, code, src in config.MART_MEASURES
    ]
    return fact.groupBy(*config.MART_GROUP).agg(*measures)


def dim_hospital(staging: DataFrame) -> DataFrame:
    """One row per hospital key, with the smallest name, region and peer group seen."""
    order = [c("hospital_name").asc_nulls_last(), c("oh_region").asc_nulls_last(), c("peer_group").asc_nulls_last()]
    return keep_best(staging.select("hospital_key", "hospital_name", "oh_region", "peer_group"), ["hospital_key"], order)


def dim_period(staging: DataFrame) -> DataFrame:
    """Distinct parsed periods with year, month and a YYYY-MM label."""
    periods = staging.filter(c("period_date").isNotNull()).select("reporting_period", "period_date").distinct()
    return periods.select(
        "reporting_period",
        "period_date",
        F.year("period_date").alias("report_year"),
        F.month("period_date").alias("report_month"),
        F.date_format("period_date", "yyyy-MM").alias("year_month"),
    )


def dim_indicator(staging: DataFrame) -> DataFrame:
    """Distinct (code, label, target) combinations; the code alone is not unique."""
    return staging.select("indicator_code", "indicator_label", "target_hours").distinct()


def phys_rows(fact: DataFrame) -> DataFrame:
    """Fact rows of the wait-to-physician indicator: one per hospital and period."""
    return fact.filter(c("indicator_code") == config.WAIT_CODE)
