"""Approximate, sampled and open-output jobs checked against exact brute-force results."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from waitlens.operators import reach, reports, stats
from waitlens.plans import analytics, dashboard
from waitlens.operators.cleaning import staged_raw_rows
from waitlens.plans.model import fact_of, mart_of, staging_of
from waitlens.sources.tables import Landing


def test_approx_distinct_within_five_percent(spark, sf_medium):
    est = {(r.oh_region, r.year): r.hospitals_estimate for r in analytics.approx_distinct_hospitals(spark, sf_medium).collect()}
    exact = (
        staging_of(spark, sf_medium)
        .filter("period_date IS NOT NULL")
        .groupBy("oh_region", F.year("period_date").alias("year"))
        .agg(F.countDistinct("hospital_key").alias("n"))
        .collect()
    )
    assert set(est) == {(r.oh_region, r.year) for r in exact}
    for r in exact:
        assert abs(est[(r.oh_region, r.year)] - r.n) <= 0.05 * r.n


def test_approx_percentiles_close_to_exact(spark, sf_medium):
    approx = {(r.indicator_code, r.reporting_period): r for r in analytics.approx_wait_percentiles(spark, sf_medium).collect()}
    values = {}
    fact = fact_of(spark, sf_medium).filter("avg_hours IS NOT NULL AND indicator_code IN ('WT_PHYS_ASSESS','LOS_LOW_URGENCY','LOS_HIGH_URGENCY','LOS_ADMITTED')")
    for r in fact.groupBy("indicator_code", "reporting_period").agg(F.sort_array(F.collect_list("avg_hours")).alias("v")).collect():
        values[(r.indicator_code, r.reporting_period)] = r.v
    assert set(approx) == set(values)
    for key, v in values.items():
        n = len(v)
        a = approx[key]
        assert a.n == n
        for p, got in ((0.5, a.p50), (0.9, a.p90)):
            k = math.ceil(p * n - 1e-12)
            exact = v[k - 1]
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            near = any(abs(pos - k) <= max(1, 0.01 * n) for pos in positions)
            assert near or abs(got - exact) <= 0.02 * abs(exact)


def test_review_sample_covers_every_region(spark, sf_medium):
    fact = fact_of(spark, sf_medium)
    sample = analytics.review_sample(spark, sf_medium)
    regions = {r.oh_region for r in fact.select("oh_region").distinct().collect()}
    got = sample.groupBy("oh_region").agg(F.count(F.lit(1)).alias("n"), F.min("sample_weight").alias("w")).collect()
    assert {r.oh_region for r in got} == regions
    assert all(r.w >= 1.0 for r in got)
    assert sample.join(fact, ["hospital_key", "reporting_period", "indicator_code"], "left_anti").count() == 0
    assert sample.count() == analytics.review_sample(spark, sf_medium).count()


def test_slice_view_tiles_equal_kpi_summary(spark, sf_medium):
    view = dashboard.dashboard_slice_view(spark, sf_medium)
    tiles = {r.label: r.value for r in view.filter("figure = 'kpi'").collect()}
    summary = reports.kpi_summary(mart_of(spark, sf_medium), dashboard.SLICE_REGION, dashboard.SUMMARY_MONTH).collect()
    assert len(summary) == 1
    assert tiles["avg_wait"] == pytest.approx(summary[0].avg_wait)
    assert tiles["rows"] == summary[0].rows
    assert {r.figure for r in view.select("figure").distinct().collect()} >= {"kpi", "trend"}


def test_preview_figures_are_consistent(spark, sf_medium):
    fig = dashboard.dashboard_preview_figures(spark, sf_medium)
    kinds = {r.figure: r["count"] for r in fig.groupBy("figure").count().collect()}
    assert kinds["trend"] == reports.wait_trend(mart_of(spark, sf_medium)).count()
    assert kinds["kpi"] == 4
    assert kinds.get("longest_waits", 0) <= 12


def test_sketches_answer_any_range(spark, sf_medium):
    land = Landing(spark, sf_medium)
    seen: dict[dt.date, set[str]] = {}
    rows = staged_raw_rows(land.extract, land.aliases).select(F.to_date("received_at").alias("d"), "hospital_key").distinct()
    for r in rows.collect():
        seen.setdefault(r.d, set()).add(r.hospital_key)
    estimates = analytics.stored_hospital_sketches(spark, sf_medium).collect()
    assert len(estimates) == 3 * len({(d.year, d.month) for d in seen})
    for r in estimates:
        exact = len(set().union(*(hospitals for d, hospitals in seen.items() if r.first_day <= d <= r.last_day)))
        assert (r.last_day - r.first_day).days + 1 == r.days
        assert abs(r.hospitals_estimate - exact) <= max(1, 0.05 * exact)


def test_ranges_without_arrivals_and_empty_sketches(spark):
    day = dt.date(2024, 2, 29)
    raw = spark.createDataFrame([("St. Anne", dt.datetime(2024, 2, 29, 8)), (" ", dt.datetime(2024, 3, 1)), ("Lost", None)], "Hospital_Name string, received_at timestamp")
    aliases = spark.createDataFrame([], "alias string, canonical string")
    sketches = reach.daily_hospital_sketches(raw, aliases)
    ranges = spark.createDataFrame([("leap", day, day), ("later", dt.date(2024, 3, 1), dt.date(2024, 3, 9))], "name string, first_day date, last_day date")
    found = {r.name: r.hospitals_estimate for r in reach.hospitals_heard_from(sketches, ranges).collect()}
    assert found == {"leap": 1, "later": 0}
    found = reach.hospitals_heard_from(sketches.limit(0), ranges).collect()
    assert [r.hospitals_estimate for r in found] == [0, 0]


def test_confidence_bands_match_a_resampling_loop(spark):
    rng = np.random.default_rng(5)
    hours, volumes = rng.normal(3, 1, 80).round(2), rng.integers(100, 3000, 80).astype(float)
    rows = [(f"h{i}", "202401", "WT_PHYS_ASSESS", float(h), float(v)) for i, (h, v) in enumerate(zip(hours, volumes))]
    rows += [("h0", "202402", "WT_PHYS_ASSESS", 2.0, 0.0), ("h1", "202401", "WT_PHYS_ASSESS", None, 5.0), ("h2", "202401", "LOS_ADMITTED", 9.0, 5.0)]
    fact = spark.createDataFrame(rows, "hospital_key string, reporting_period string, indicator_code string, avg_hours double, patient_volume double")
    found = {r.reporting_period: r for r in stats.wait_confidence_bands(fact, replicates=1000).collect()}
    picks = rng.integers(0, 80, (4000, 80))
    waits = (hours * volumes)[picks].sum(axis=1) / volumes[picks].sum(axis=1)
    lower, upper = np.quantile(waits, [0.025, 0.975])
    band = found["202401"]
    assert band.avg_wait == pytest.approx((hours * volumes).sum() / volumes.sum())
    assert band.hospitals == 80
    assert abs(band.lower - lower) < 0.15 * (upper - lower) and abs(band.upper - upper) < 0.15 * (upper - lower)
    assert (found["202402"].avg_wait, found["202402"].lower, found["202402"].upper) == (None, None, None)
    again = {r.reporting_period: r for r in stats.wait_confidence_bands(fact.repartition(7), replicates=1000).collect()}
    assert again["202401"].lower == pytest.approx(band.lower) and again["202401"].upper == pytest.approx(band.upper)
