"""Learned and iterative jobs checked against brute force or held-out accuracy."""

from __future__ import annotations

import numpy as np

from pyspark.sql import functions as F

from waitlens.operators.clustering import DIMS, kmeans
from waitlens.operators.lookups import alias_chain_closure
from waitlens.operators.model import phys_rows
from waitlens.plans import learned
from waitlens.plans.model import fact_of
from waitlens.sources.tables import Landing


def brute_force_kmeans(keys, points, k=4, rounds=100):
    order = sorted(range(len(keys)), key=lambda i: (points[i][0], keys[i]))
    n = len(keys)
    cent = [list(points[order[i * n // k]]) for i in range(k)]
    prev = None
    assign = None
    for _ in range(rounds):
        assign = [min(range(k), key=lambda j: (sum((p[d] - cent[j][d]) ** 2 for d in range(4)), j)) for p in points]
        new = [list(c) for c in cent]
        for j in range(k):
            members = [points[i] for i in range(n) if assign[i] == j]
            if members:
                new[j] = list(np.mean(members, axis=0))
        cent = new
        if prev == assign:
            break
        prev = assign
    return {keys[i]: (assign[i], float(np.sqrt(sum((points[i][d] - cent[assign[i]][d]) ** 2 for d in range(4))))) for i in range(n)}


def test_kmeans_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[2, 4, 8, 12], [3, 5, 9, 20], [1.5, 3, 6, 10], [4, 6, 12, 30]], float)
    pts = np.vstack([c + rng.normal(0, 0.4, size=(15, 4)) for c in centres])
    keys = [f"h{i:03d}" for i in range(len(pts))]
    df = spark.createDataFrame([(k, *map(float, p)) for k, p in zip(keys, pts)], "hospital_key string, " + ", ".join(f"{d} double" for d in DIMS))
    got = {r.hospital_key: (r.cluster, r.distance) for r in kmeans(df).collect()}
    want = brute_force_kmeans(keys, [list(p) for p in pts])
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(abs(got[k][1] - want[k][1]) < 1e-9 for k in keys)


def test_forecast_beats_last_value(spark, sf_medium):
    fc = learned.wait_forecast_next_months(spark, sf_medium)
    actual = phys_rows(fact_of(spark, sf_medium)).filter("avg_hours IS NOT NULL")
    last = actual.filter("reporting_period <= '202506'").groupBy("hospital_key").agg(F.max_by("avg_hours", "reporting_period").alias("naive"))
    scored = fc.join(actual.select("hospital_key", "reporting_period", "avg_hours"), ["hospital_key", "reporting_period"]).join(last, "hospital_key")
    r = scored.agg(F.avg(F.abs(F.col("forecast") - F.col("avg_hours"))).alias("mae"), F.avg(F.abs(F.col("naive") - F.col("avg_hours"))).alias("naive")).collect()[0]
    assert r.mae <= 0.95 * r.naive
    assert fc.filter((F.col("forecast") < 0) | (F.col("forecast") > 72)).count() == 0


def test_reject_scores_rank_rejects_first(spark, sf_medium):
    scores = learned.suspect_submission_classifier(spark, sf_medium)
    verdicts = Landing(spark, sf_medium).reviews.select("review_id", "verdict")
    data = scores.join(verdicts, "review_id").toPandas()
    assert data.reject_score.between(0, 1).all()
    pos = data[data.verdict == "reject"].reject_score.values
    neg = data[data.verdict != "reject"].reject_score.values
    auc = np.mean([(p > neg).mean() + 0.5 * (p == neg).mean() for p in pos])
    assert auc >= 0.7


def test_alias_chains_and_cycles(spark):
    # Made-up lookup entries: a chain of two hops, a two-entry cycle, a self entry and a plain entry.
    aliases = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("x", "y"), ("y", "x"), ("s", "s"), ("p", "q")], "alias string, canonical string"
    )
    got = {r.alias: (r.final_canonical, r.hops, r.cycle) for r in alias_chain_closure(aliases).collect()}
    assert got == {
        "a": ("c", 2, False),
        "b": ("c", 1, False),
        "x": (None, None, True),
        "y": (None, None, True),
        "s": (None, None, True),
        "p": ("q", 1, False),
    }


def test_long_alias_chain_resolves(spark):
    chain = spark.range(1500).selectExpr("concat('h', id) as alias", "concat('h', id + 1) as canonical")
    got = {r.alias: r for r in alias_chain_closure(chain).collect()}
    assert (got["h0"].final_canonical, got["h0"].hops, got["h0"].cycle) == ("h1500", 1500, False)
    assert all(r.final_canonical == "h1500" for r in got.values())
