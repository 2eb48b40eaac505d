"""A hand-worked extract whose staging, fact, mart, checks and measures are known exactly.

The rows are made up for this test: three spellings of one hospital, an alias,
a missing volume, a percent with '%', out-of-range values, an unknown code, an
invalid month and a blank hospital.
"""

from __future__ import annotations

import datetime as dt

import pytest

from waitlens import config
from waitlens.operators import model, reports
from waitlens.operators.cleaning import clean_extract

ROWS = [
    ("Alpha General", "East", "Teaching", "202501", "WT_PHYS_ASSESS", "2.0", "100", "80", "2.0"),
    (" ALPHA  GEN ", "EAST", "Teaching", "2025-01", "wt_phys_assess", "3.0", "100", "70%", "2.0"),
    ("Alpha General", "East", "Teaching", "1/2025", "WT_PHYS_ASSESS", "9.0", "", "60", "2.0"),
    ("Alpha General", "East", "Teaching", "2025-01-01", "LOS_LOW_URGENCY", "5.0", "50", "60", "4.0"),
    ("Alpha General", "East", "Teaching", "202501", "LOS_ADMITTED", "72", "10", "101", "8.0"),
    ("Beta Clinic", "West", "Large Community", "202501", "WT_PHYS_ASSESS", "-1.0", "300", "", "2.0"),
    ("Beta Clinic", "West", "Large Community", "202501", "LOS_LOW_URGENCY", "4.0", "40", "90%", "4.0"),
    ("Gamma of the Lake", "East", "Teaching", "202501", "WT_PHYS_ASSESS", "1.0", "400", "abc", "2.0"),
    ("Gamma of the Lake", "East", "Teaching", "202501", "LOS_LOW_URGENCY", "", "20", "30", "4.0"),
    ("Gamma of the Lake", "East", "Teaching", "202501", "OTHER", "1.5", "5", "50", ""),
    ("Delta", "North", "Teaching", "202513", "WT_PHYS_ASSESS", "2.5", "10", "50", "2.0"),
    ("   ", "East", "Teaching", "202501", "WT_PHYS_ASSESS", "2.0", "10", "50", "2.0"),
]
LABELS = [(code, f"label of {code}") for code in config.INDICATOR_CODES]


@pytest.fixture(scope="module")
def tables(spark):
    raw = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in config.RAW_COLUMNS))
    aliases = spark.createDataFrame([("alpha gen", "alpha general")], "alias string, canonical string")
    labels = spark.createDataFrame(LABELS, "indicator_code string, indicator_label string")
    stg = clean_extract(raw, aliases, labels).cache()
    fact = model.fact_table(stg).cache()
    mart = model.mart_table(fact).cache()
    return stg, fact, mart


def test_staging(tables):
    stg, _, _ = tables
    rows = stg.collect()
    assert len(rows) == 11
    delta = [r for r in rows if r.hospital_key == "delta"][0]
    assert delta.reporting_period == "202513" and delta.period_date is None
    alias_row = [r for r in rows if r.avg_hours == 3.0][0]
    assert (alias_row.hospital_key, alias_row.oh_region, alias_row.indicator_code, alias_row.pct_within_target) == (
        "alpha general",
        "East",
        "WT_PHYS_ASSESS",
        70.0,
    )
    admitted = [r for r in rows if r.indicator_code == "LOS_ADMITTED"][0]
    assert admitted.avg_hours == 72.0 and admitted.pct_within_target is None


def test_fact_keeps_best_and_flags(tables):
    _, fact, _ = tables
    rows = fact.collect()
    assert len(rows) == 8
    wait = [r for r in rows if r.hospital_key == "alpha general" and r.indicator_code == "WT_PHYS_ASSESS"][0]
    assert (wait.avg_hours, wait.patient_volume) == (3.0, 100.0)
    flagged = sorted((r.hospital_key, r.indicator_code) for r in rows if r.over_target_flag == 1)
    assert flagged == [("alpha general", "LOS_ADMITTED"), ("alpha general", "LOS_LOW_URGENCY"), ("alpha general", "WT_PHYS_ASSESS")]
    other = [r for r in rows if r.indicator_code == "OTHER"][0]
    assert other.indicator_label is None and other.target_hours is None


def test_dimensions(tables):
    stg, _, _ = tables
    assert model.dim_hospital(stg).count() == 4
    assert [tuple(r) for r in model.dim_period(stg).collect()] == [("202501", dt.date(2025, 1, 1), 2025, 1, "2025-01")]
    assert model.dim_indicator(stg).count() == 4
    names = {r.hospital_key: r.hospital_name for r in model.dim_hospital(stg).collect()}
    assert names["gamma of the lake"] == "Gamma of The Lake"


def test_mart(tables):
    _, _, mart = tables
    rows = {r.hospital_name: r for r in mart.collect()}
    assert set(rows) == {"Alpha General", "Beta Clinic", "Gamma of The Lake"}
    a, b, g = rows["Alpha General"], rows["Beta Clinic"], rows["Gamma of The Lake"]
    assert (a.avg_wait_physician_hrs, a.volume_physician_assess, a.avg_los_low_urgency_hrs, a.volume_low_urgency) == (3.0, 100.0, 5.0, 50.0)
    assert (a.pct_within_target_low, a.avg_los_admitted_hrs, a.volume_admitted, a.pct_within_target_admitted) == (60.0, 72.0, 10.0, None)
    assert (b.avg_wait_physician_hrs, b.volume_physician_assess, b.avg_los_low_urgency_hrs, b.pct_within_target_low) == (None, 300.0, 4.0, 90.0)
    assert (g.avg_wait_physician_hrs, g.avg_los_low_urgency_hrs, g.volume_low_urgency, g.pct_within_target_low) == (1.0, None, 20.0, 30.0)


def test_measures(tables):
    _, _, mart = tables
    assert reports.weighted_wait_paired(mart).collect()[0].avg_wait == pytest.approx(1.4)
    assert reports.weighted_wait_all_weights(mart).collect()[0].avg_wait == pytest.approx(0.875)
    trend = reports.wait_trend(mart).collect()[0]
    assert (trend.w, trend.v, trend.avg_wait) == (700.0, 800.0, pytest.approx(0.875))
    assert reports.mean_pct_within_target_low(mart).collect()[0].pct_within == pytest.approx(60.0)
    assert reports.over_target_share_all(mart).collect()[0].share == pytest.approx(1 / 3)
    assert reports.over_target_share_reported(mart).collect()[0].share == pytest.approx(1 / 2)
    gap = reports.admitted_gap_to_target(mart).collect()[0]
    assert (gap.gap, gap.gap_skip_null) == (pytest.approx(16.0), pytest.approx(64.0))
    assert reports.snapshot_count(mart).collect()[0].rows == 3


def test_region_breakdown(tables):
    _, _, mart = tables
    rows = [tuple(r) for r in reports.region_breakdown(mart).orderBy("position").collect()]
    assert rows == [("East", 2.0, 45.0, 1), ("West", None, 90.0, 2)]


def test_spellings_with_one_display_name_are_one_hospital_in_reports(spark, tables):
    """Made-up rows of one hospital under two keys."""
    raw = spark.createDataFrame(
        [(name, "East", "Teaching", "202501", "WT_PHYS_ASSESS", hours, "100", "80", "2.0") for name, hours in (("ST. MICHAEL'S", "1.0"), ("St Michaels", "3.0"))],
        ", ".join(f"{c} string" for c in config.RAW_COLUMNS),
    )
    none = spark.createDataFrame([], "alias string, canonical string")
    labels = spark.createDataFrame(LABELS, "indicator_code string, indicator_label string")
    mart = model.mart_table(model.fact_table(clean_extract(raw, none, labels)))
    waits = reports.wait_by_hospital(mart).collect()
    assert [(r.hospital_name, r.avg_wait) for r in waits] == [("St. Michael's", 2.0)]
