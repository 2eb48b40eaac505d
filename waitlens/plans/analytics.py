"""Analytic jobs over the fact and the mart: series, rankings, distributions and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitlens.operators import levels, reach, stats, timeseries
from waitlens.plans.model import fact_of, staging_of
from waitlens.session import job_dir
from waitlens.sources.store import overwrite_table
from waitlens.sources.tables import Landing


def hospital_rank_within_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each hospital's wait within its region and month."""
    return timeseries.hospital_rank_within_region_month(fact_of(spark, data_dir))


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hospital's wait against its previous calendar month."""
    return timeseries.month_over_month_change(fact_of(spark, data_dir))


def rolling_12_month_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month weighted wait per hospital and month."""
    return timeseries.rolling_12_month_wait(fact_of(spark, data_dir))


def year_over_year_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly weighted wait per region with the change from the previous year."""
    return timeseries.year_over_year_region(fact_of(spark, data_dir))


def top_improvers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hospitals whose weighted wait fell most from 2024 to 2025."""
    return timeseries.top_improvers(fact_of(spark, data_dir), 2024, 2025, 10)


def consecutive_months_over_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of months over the four-hour low-urgency target per hospital."""
    return timeseries.consecutive_months_over(fact_of(spark, data_dir))


def hospital_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each hospital's region and peer group."""
    return timeseries.hospital_attribute_history(fact_of(spark, data_dir))


def volume_share_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hospital's share of its region's physician-assessment volume per month."""
    return timeseries.volume_share_by_hospital(fact_of(spark, data_dir))


def missing_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months missing inside each hospital's reporting history."""
    return timeseries.missing_month_gaps(fact_of(spark, data_dir))


def hospital_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators reported, and reported with hours, per hospital-month."""
    return timeseries.hospital_month_completeness(fact_of(spark, data_dir))


def over_target_rate_by_indicator_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fact rows above their own target per indicator and month."""
    return timeseries.over_target_rate_by_indicator_month(fact_of(spark, data_dir))


def peer_group_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted wait per peer group and month."""
    return timeseries.peer_group_benchmark(fact_of(spark, data_dir))


def exact_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of hours per indicator and month."""
    return stats.exact_wait_percentiles(fact_of(spark, data_dir))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of hours per indicator and month."""
    return stats.approx_wait_percentiles(fact_of(spark, data_dir))


def approx_distinct_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting hospitals per region and year."""
    return stats.approx_distinct_hospitals(staging_of(spark, data_dir))


def stored_hospital_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each arrival day's hospitals; estimate from them how many reported over the month, quarter and year up to each month's end."""
    land = Landing(spark, data_dir)
    daily = reach.daily_hospital_sketches(land.extract, land.aliases)
    sketches = overwrite_table(daily, f"{job_dir(spark, 'stored_hospital_sketches', data_dir)}/daily")
    return reach.hospitals_heard_from(sketches, reach.trailing_ranges(sketches, (30, 91, 365)))


def wait_confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly weighted wait with a 95% band, to tell a real change from a change in who reported."""
    return stats.wait_confidence_bands(fact_of(spark, data_dir))


def wait_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital-months far from the hospital's own typical wait."""
    return stats.wait_anomaly_flags(fact_of(spark, data_dir))


def wait_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a hospital's wait to physician moved to a new lasting level."""
    return levels.wait_level_shifts(fact_of(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stratified random sample of fact rows per region for manual review."""
    return stats.review_sample(fact_of(spark, data_dir))
