"""Distribution statistics: exact and approximate percentiles, distinct counts,
robust anomaly scores, confidence bands and stratified review samples."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens import config
from waitlens.operators.model import phys_rows
from waitlens.session import storage_root

c = F.col

# Robust z-scores use the MAD scaled to a normal standard deviation.
MAD_SCALE = 1.4826
ANOMALY_Z = 3.5


def known_code_hours(fact: DataFrame) -> DataFrame:
    return fact.filter(c("avg_hours").isNotNull() & c("indicator_code").isin(*config.INDICATOR_CODES))


def exact_wait_percentiles(fact: DataFrame) -> DataFrame:
    """Per indicator and month: n, and the smallest values with at least 50% / 90% of values at or below.

    Rows are first counted per distinct value (a partial aggregation), so the
    running counts are taken over a group's distinct values, not its rows. The
    k-th smallest value, k = ceil(p * n) in integers, is the first value whose
    running count reaches k.
    """
    group = ["indicator_code", "reporting_period"]
    counts = known_code_hours(fact).groupBy(*group, "avg_hours").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*group).orderBy("avg_hours").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumns({"_cum": F.sum("_c").over(running), "n": F.sum("_c").over(Window.partitionBy(*group))})
    k50 = F.floor((c("n") + 1) / 2)
    k90 = F.floor((c("n") * 9 + 9) / 10)
    return ranked.groupBy(*group).agg(
        F.max("n").alias("n"),
        F.min(F.when(c("_cum") >= k50, c("avg_hours"))).alias("p50"),
        F.min(F.when(c("_cum") >= k90, c("avg_hours"))).alias("p90"),
    )


def approx_wait_percentiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per indicator and month from mergeable sketches."""
    rows = known_code_hours(fact)
    return rows.groupBy("indicator_code", "reporting_period").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("avg_hours", [0.5, 0.9], accuracy).alias("_p"),
    ).select("indicator_code", "reporting_period", "n", c("_p")[0].alias("p50"), c("_p")[1].alias("p90"))


def approx_distinct_hospitals(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct hospitals per region and year."""
    rows = staging.filter(c("period_date").isNotNull())
    return rows.groupBy("oh_region", F.year("period_date").alias("year")).agg(
        F.approx_count_distinct("hospital_key", rsd).cast("double").alias("hospitals_estimate")
    )


def wait_anomaly_flags(fact: DataFrame, threshold: float = ANOMALY_Z) -> DataFrame:
    """Hospital-months whose wait is far from the hospital's own median, by robust z-score."""
    storage_root(fact.sparkSession)
    # Read three times below, so the one-per-hospital-month rows are checkpointed once.
    rows = phys_rows(fact).filter(c("avg_hours").isNotNull()).select("hospital_key", "reporting_period", "avg_hours").checkpoint(eager=True)
    med = rows.groupBy("hospital_key").agg(F.median("avg_hours").alias("med"))
    dev = rows.join(med, "hospital_key")
    mad = dev.groupBy("hospital_key").agg(F.median(F.abs(c("avg_hours") - c("med"))).alias("mad"))
    scored = dev.join(mad.filter(c("mad") > 0), "hospital_key").withColumn(
        "z", (c("avg_hours") - c("med")) / (F.lit(MAD_SCALE) * c("mad"))
    )
    return scored.filter(F.abs(c("z")) > threshold).select("hospital_key", "reporting_period", "avg_hours", "med", "mad", "z")


def poisson_draw(*keys: Column) -> Column:
    """A Poisson(1) number that depends on `keys` alone, so it survives re-runs and any partitioning."""
    uniform = F.pmod(F.xxhash64(*keys), F.lit(1 << 53)) / float(1 << 53)
    at_most = [sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) for k in range(12)]
    return sum((F.when(uniform >= p, 1).otherwise(0) for p in at_most[1:]), F.when(uniform >= at_most[0], 1).otherwise(0))


def wait_confidence_bands(fact: DataFrame, replicates: int = 200, level: float = 0.95) -> DataFrame:
    """Monthly volume-weighted wait to physician with a bootstrap band around it.

    Each replicate counts every hospital of a month a Poisson(1) number of times, as
    drawing hospitals with replacement would, and the band holds the middle `level` of
    the replicates' weighted waits. All replicates are summed in one aggregation, which
    keeps a row per month and replicate on the map side. Rows lacking hours or volume
    take no part; a month whose volume is 0 has no wait and no band.
    """
    sums = [F.sum(c("_times") * c("avg_hours") * c("patient_volume")).alias("_wv"), F.sum(c("_times") * c("patient_volume")).alias("_v")]
    rows = phys_rows(fact).filter(c("avg_hours").isNotNull() & c("patient_volume").isNotNull())
    rows = rows.select("hospital_key", "reporting_period", "avg_hours", "patient_volume")
    rows = rows.withColumn("_replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
    # Replicate 0 is the data as they are.
    times = F.when(c("_replicate") == 0, 1).otherwise(poisson_draw(c("hospital_key"), c("reporting_period"), c("_replicate")))
    waits = rows.withColumn("_times", times).groupBy("reporting_period", "_replicate").agg(*sums, F.count("*").alias("_n"))
    waits = waits.withColumn("_wait", F.try_divide("_wv", "_v"))
    drawn = F.when(c("_replicate") > 0, c("_wait"))
    return waits.groupBy("reporting_period").agg(
        F.max(F.when(c("_replicate") == 0, c("_wait"))).alias("avg_wait"),
        F.percentile(drawn, (1 - level) / 2).alias("lower"),
        F.percentile(drawn, (1 + level) / 2).alias("upper"),
        F.max("_n").alias("hospitals"),
    )


def review_sample(fact: DataFrame, per_region: int = 20, seed: int = 7) -> DataFrame:
    """A random sample of fact rows drawn separately in each region for manual review.

    Each region is sampled at rate min(1, per_region / region_rows), so small
    regions are covered as well as large ones; sample_weight scales a sampled
    row back to its region. The per-region counts are a small aggregate.
    """
    counts = fact.groupBy("oh_region").agg(F.count(F.lit(1)).alias("_region_rows"))
    rate = F.least(F.lit(1.0), F.lit(float(per_region)) / c("_region_rows"))
    with_rate = fact.join(counts, "oh_region").withColumn("_rate", rate)
    # A hash of the row's key is a uniform draw that stays the same if a task is re-run.
    draw = F.pmod(F.xxhash64(*[c(k) for k in config.FACT_KEY], F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sampled = with_rate.filter(draw < c("_rate"))
    return sampled.withColumn("sample_weight", 1.0 / c("_rate")).drop("_rate", "_region_rows")
