"""Laws the model keeps: idempotent selection, independence from row order and
partitioning, incremental merges equal to the batch build, and file round trips."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import functions as F

from oracle import normalise
from waitlens import config
from waitlens.operators import audits, model
from waitlens.plans.model import staging_of


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_fact_selection_is_idempotent(spark, sf_small):
    fact = model.fact_table(staging_of(spark, sf_small))
    again = model.fact_table(fact.drop("over_target_flag"))
    assert rows(fact) == rows(again)


def test_fact_does_not_depend_on_partitioning(spark, sf_small):
    stg = staging_of(spark, sf_small)
    one = model.fact_table(stg.coalesce(1))
    many = model.fact_table(stg.repartition(13, F.rand(3)))
    assert rows(one) == rows(many)


def test_fact_key_is_unique(spark, sf_small):
    fact = model.fact_table(staging_of(spark, sf_small))
    assert fact.groupBy(*config.FACT_KEY).count().filter("count > 1").count() == 0


def test_only_impossible_shares_contradict_the_mean(spark):
    """Means and shares taken from single waits always go together; shares moved beyond what the mean allows do not."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(200):
        target, waits = float(rng.choice([2, 4, 8])), rng.choice([0.0, 1.0, 3.9, 4.0, 9.0, 72.0], rng.integers(1, 12))
        rows.append((f"h{i}", "202401", "x", float(waits.mean()), target, float((waits <= target).mean() * 100)))
    rows += [("low", "202401", "x", 1.0, 4.0, 70.0), ("high", "202401", "x", 38.0, 4.0, 55.0), ("edge", "202401", "x", 1.0, 4.0, 75.0)]
    rows += [("h", "1", "x", None, 4.0, 70.0), ("h", "2", "x", 1.0, None, 0.0), ("h", "3", "x", 1.0, 0.0, 0.0), ("h", "4", "x", 1.0, 4.0, None)]
    schema = "hospital_key string, reporting_period string, indicator_code string, avg_hours double, target_hours double, pct_within_target double"
    found = audits.contradictory_target_shares(spark.createDataFrame(rows, schema)).collect()
    assert {(r.hospital_key, r.least_pct, r.greatest_pct) for r in found} == {("low", 75.0, 100.0), ("high", 0.0, 50.0)}
