"""The legacy flagged extract: keep-first on uncleaned text, then an over-target flag.

This reproduces the older record-level job, which differs from the fact on
purpose: keys are the raw (trimmed) name, period and code with no case folding
or aliasing, hours do not break volume ties first, a '%' makes a value
missing, and a present value counts as over a missing target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.functions.numbers import coerce_number
from waitlens.operators.dedupe import keep_best
from waitlens.sources.fixed_width import scan_fixed_width

c = F.col
LEGACY_KEY = ("hospital_name", "reporting_period", "indicator_code")


def legacy_number(name: str):
    return F.when(~c(name).contains("%"), coerce_number(name))


def legacy_flagged_extract(lines: DataFrame, line_col: str = "line") -> DataFrame:
    fields = scan_fixed_width(lines, line_col, skip_blank=False)
    rows = fields.select(
        c("Hospital_Name").alias("hospital_name"),
        c("OH_Region").alias("oh_region"),
        c("Peer_Group").alias("peer_group"),
        c("Reporting_Period").alias("reporting_period"),
        c("Indicator_Code").alias("indicator_code"),
        legacy_number("Avg_Hours").alias("avg_hours"),
        legacy_number("Patient_Volume").alias("patient_volume"),
        legacy_number("Pct_Within_Target").alias("pct_within_target"),
        legacy_number("Target_Hours").alias("target_hours"),
    )
    order = [
        c("patient_volume").desc_nulls_last(),
        c("avg_hours").asc_nulls_last(),
        c("pct_within_target").asc_nulls_last(),
        c("target_hours").asc_nulls_last(),
        c("oh_region").asc_nulls_last(),
        c("peer_group").asc_nulls_last(),
    ]
    best = keep_best(rows, LEGACY_KEY, order)
    flag = F.when(c("avg_hours").isNotNull() & (c("target_hours").isNull() | (c("avg_hours") > c("target_hours"))), 1).otherwise(0)
    return best.withColumn("over_target_flag", flag.cast("int"))
