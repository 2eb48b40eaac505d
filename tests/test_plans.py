"""Physical-plan shape: no Python in the hot path, broadcast lookups, bounded shuffles."""

from __future__ import annotations

import contextlib
import io

from waitlens.operators import model
from waitlens.plans import dashboard
from waitlens.plans.model import staging_of


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_staging_is_one_narrow_plan_with_broadcast_lookups(spark, sf_small):
    text = plan_text(staging_of(spark, sf_small))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_fact_pre_limits_each_key_before_the_shuffle(spark, sf_small):
    fact = model.fact_table(staging_of(spark, sf_small))
    text = plan_text(fact)
    assert "WindowGroupLimit" in text


def test_mart_adds_one_aggregation_shuffle(spark, sf_small):
    fact = model.fact_table(staging_of(spark, sf_small))
    before = plan_text(fact).count("Exchange hashpartitioning")
    after = plan_text(model.mart_table(fact)).count("Exchange hashpartitioning")
    assert after - before <= 1


def test_month_is_filtered_before_the_best_rows_are_chosen(spark, sf_small):
    plan = dashboard.slice_region_month(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("202303") > plan.rindex("Window")


def test_preview_figures_come_from_one_stored_mart(spark, sf_small):
    files = dashboard.dashboard_preview_figures(spark, sf_small).inputFiles()
    assert files and all("/mart_hospital_month/" in f for f in files), "no figure cleans the extract again"


def test_slice_view_comes_from_one_stored_mart(spark, sf_small):
    files = dashboard.dashboard_slice_view(spark, sf_small).inputFiles()
    assert files and all("/mart_hospital_month/" in f for f in files), "no figure cleans the extract again"


def test_detail_table_order_and_columns(spark, sf_small):
    table = dashboard.detail_table(spark, sf_small)
    assert table.columns == ["Hospital", "Region", "Wait (hrs)", "Low-urgency LOS (hrs)", "% within target", "Volume"]
    waits = [r["Wait (hrs)"] for r in table.collect()]
    reported = [w for w in waits if w is not None]
    assert reported == sorted(reported, reverse=True) != []
    assert waits[: len(reported)] == reported, "missing waits come last"
