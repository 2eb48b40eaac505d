"""Forecasting each hospital's monthly wait to physician from its own history.

The model is level + trend + season, fitted with aggregations only:
the season is the average deviation of a calendar month from each hospital's
mean (12 numbers), the trend is one pooled within-hospital slope of the
de-seasonalised hours against the month index, and the level is the mean of a
hospital's last `level_months` de-seasonalised training months, centred at the
mean month of that window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens import config
from waitlens.functions.periods import month_index
from waitlens.operators.model import phys_rows
from waitlens.session import storage_root

c = F.col


def forecast_waits(
    fact: DataFrame,
    train_until: str,
    first: str,
    last: str,
    min_months: int = 24,
    level_months: int = 24,
) -> DataFrame:
    """Forecasts for reported months in [first, last] of hospitals with at least `min_months` training months.

    The physician-wait rows (one per hospital and month) are checkpointed once,
    since the fit reads them several times.
    """
    storage_root(fact.sparkSession)
    rows = (
        phys_rows(fact)
        .filter(c("avg_hours").isNotNull())
        .select("hospital_key", "reporting_period", "avg_hours", month_index("reporting_period").alias("_m"))
        .withColumn("_mon", F.pmod(c("_m"), F.lit(12)))
        .checkpoint(eager=True)
    )
    train = rows.filter(c("reporting_period") <= train_until)
    per_h = train.groupBy("hospital_key").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("avg_hours").alias("_hmean"), F.max("_m").alias("_last")
    )
    eligible = per_h.filter(c("_n") >= min_months)
    with_mean = train.join(per_h.select("hospital_key", "_hmean"), "hospital_key")
    # Twelve calendar-month effects: a bounded table.
    season = with_mean.groupBy("_mon").agg(F.avg(c("avg_hours") - c("_hmean")).alias("_season"))
    deseason = train.join(F.broadcast(season), "_mon").withColumn("_y", c("avg_hours") - c("_season"))
    centred = deseason.withColumns(
        {
            "_xc": c("_m") - F.avg("_m").over(Window.partitionBy("hospital_key")),
            "_yc": c("_y") - F.avg("_y").over(Window.partitionBy("hospital_key")),
        }
    )
    # The pooled slope is one model parameter, so it comes back as a scalar.
    slope = centred.agg(F.try_divide(F.sum(c("_xc") * c("_yc")), F.sum(c("_xc") * c("_xc")))).collect()[0][0] or 0.0
    recent = deseason.join(per_h.select("hospital_key", "_last"), "hospital_key").filter(c("_m") > c("_last") - level_months)
    level = recent.groupBy("hospital_key").agg(F.avg("_y").alias("_level"), F.avg("_m").alias("_centre"))
    target = rows.filter(c("reporting_period").between(first, last)).join(eligible.select("hospital_key"), "hospital_key", "left_semi")
    scored = target.join(level, "hospital_key").join(F.broadcast(season), "_mon", "left")
    raw = c("_level") + F.lit(float(slope)) * (c("_m") - c("_centre")) + F.coalesce(c("_season"), F.lit(0.0))
    lo, hi = config.HOURS_RANGE
    return scored.select("hospital_key", "reporting_period", F.least(F.greatest(raw, F.lit(lo)), F.lit(hi)).alias("forecast"))
