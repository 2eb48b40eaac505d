"""Dashboard and measure jobs: each reads the landed tables, derives the mart and reports on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.operators import reports
from waitlens.operators.model import fact_table, mart_table
from waitlens.plans.model import fact_of, mart_of, staging_of
from waitlens.session import job_dir
from waitlens.sources.store import overwrite_table
from waitlens.sources.tables import Landing

# The region and months the fixed dashboard views show.
SLICE_REGION = "Central Lakes"
SLICE_MONTH = dt.date(2023, 3, 1)
SUMMARY_MONTH = dt.date(2024, 1, 1)


def latest_mart_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart of the latest reporting period alone, chosen before any best submission is."""
    dated = staging_of(spark, data_dir).where("period_date is not null")
    latest = dated.agg(F.max("reporting_period").alias("reporting_period"))
    return mart_table(fact_table(dated.join(F.broadcast(latest), "reporting_period", "left_semi")))


def stored_mart_of(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The mart, stored for a job that takes several figures from it, so that the extract is cleaned once and not per figure."""
    return overwrite_table(mart_of(spark, data_dir), f"{job_dir(spark, job, data_dir)}/mart_hospital_month")


def weighted_wait_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted wait to physician over rows reporting both wait and volume."""
    return reports.weighted_wait_paired(mart_of(spark, data_dir))


def weighted_wait_all_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted wait whose denominator counts every reported volume."""
    return reports.weighted_wait_all_weights(mart_of(spark, data_dir))


def mean_pct_within_target_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean percent of low-urgency visits within target."""
    return reports.mean_pct_within_target_low(mart_of(spark, data_dir))


def over_target_share_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all hospital-months whose low-urgency stay is above four hours."""
    return reports.over_target_share_all(mart_of(spark, data_dir))


def over_target_share_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hospital-months with a reported low-urgency stay that is above four hours."""
    return reports.over_target_share_reported(mart_of(spark, data_dir))


def admitted_gap_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours by which admitted stays exceed eight hours."""
    return reports.admitted_gap_to_target(mart_of(spark, data_dir))


def snapshot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the latest snapshot and its date."""
    return reports.snapshot_count(latest_mart_of(spark, data_dir))


def wait_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume-weighted wait to physician, the dashboard's trend line."""
    return reports.wait_trend(mart_of(spark, data_dir))


def wait_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly weighted wait per region."""
    return reports.wait_trend_by_region(mart_of(spark, data_dir))


def wait_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted wait per hospital over all months, longest first."""
    return reports.wait_by_hospital(mart_of(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows of the latest date, the dashboard's default month."""
    return reports.latest_snapshot(latest_mart_of(spark, data_dir))


def slice_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows for the region and month chosen on the slicers."""
    return reports.slice_region_month(mart_of(spark, data_dir), SLICE_MONTH, SLICE_REGION)


def region_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wait and percent within target per region in the latest snapshot."""
    return reports.region_breakdown(latest_mart_of(spark, data_dir))


def admitted_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted stay and its gap to eight hours per hospital in the latest snapshot."""
    return reports.admitted_matrix(latest_mart_of(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers for one region and month."""
    return reports.kpi_summary(mart_of(spark, data_dir), SLICE_REGION, SUMMARY_MONTH)


def kpi_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers of the static preview for the latest snapshot."""
    return reports.kpi_latest(latest_mart_of(spark, data_dir))


def drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows behind the hospital-months whose wait is above four hours."""
    fact = fact_of(spark, data_dir)
    return reports.drill_through(mart_table(fact), fact)


def slicer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the region and month slicers."""
    return reports.slicer_domains(mart_of(spark, data_dir))


def hospital_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest snapshot's hospitals by wait, shortest first."""
    return reports.hospital_ranking(latest_mart_of(spark, data_dir))


def top_k_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve longest waits of the latest snapshot, listed shortest first."""
    return reports.top_k_waits(latest_mart_of(spark, data_dir), 12)


def dashboard_request_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers for every logged dashboard filter request."""
    return reports.dashboard_request_kpis(Landing(spark, data_dir).requests, mart_of(spark, data_dir))


def kpi_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """All headline measures per region and reporting month."""
    return reports.kpi_by_region_month(mart_of(spark, data_dir))


def target_attainment_by_peer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-urgency target attainment per peer group and month."""
    return reports.target_attainment_by_peer_group(mart_of(spark, data_dir))


def region_peer_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted wait with region, peer-group and month subtotals and a grand total."""
    return reports.region_peer_month_rollup(mart_of(spark, data_dir))


def mart_grain_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital-months split into several mart rows."""
    return reports.mart_grain_split(mart_of(spark, data_dir))


def dashboard_preview_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the static dashboard preview: trend, longest waits, KPI tiles, region bars."""
    return reports.preview_figures(stored_mart_of(spark, data_dir, "dashboard_preview_figures"))


def dashboard_slice_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One interactive view for the chosen region and month: KPIs, regional trend, ranking and detail."""
    return reports.slice_view(stored_mart_of(spark, data_dir, "dashboard_slice_view"), SLICE_REGION, SUMMARY_MONTH)


def detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail grid for the chosen region and month, longest wait first."""
    return reports.detail_table(reports.slice_region_month(mart_of(spark, data_dir), SUMMARY_MONTH, SLICE_REGION))
