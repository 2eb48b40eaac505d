"""Keep-best deduplication: one row per key, chosen by a total order.

A `row_number() == 1` filter lets Catalyst insert a partial WindowGroupLimit
before the shuffle, so every map task sends at most one row per key. A hot key
(one hospital's daily re-sends) therefore costs at most one row per map task
in the exchange, never its whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

F_ = F.col


def fact_order() -> list[Column]:
    """Order that picks the best submission of a natural key: most volume (missing
    as 0), then most hours, then the remaining columns so that the choice is total."""
    return [
        F.coalesce(F_("patient_volume"), F.lit(0.0)).desc_nulls_last(),
        F_("avg_hours").desc_nulls_last(),
        F_("pct_within_target").desc_nulls_last(),
        F_("patient_volume").desc_nulls_last(),
        F_("target_hours").asc_nulls_last(),
        F_("oh_region").asc_nulls_last(),
        F_("peer_group").asc_nulls_last(),
        F_("period_date").asc_nulls_last(),
    ]


def keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under `order`."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def fact_order_key() -> list[Column]:
    """Fields whose ascending struct order is `fact_order()`: the smallest struct is the best row.

    Used with MIN over a struct, which aggregates partially on the map side.
    """
    def nulls_last(name: str, descending: bool = False) -> list[Column]:
        return [F_(name).isNull(), -F_(name) if descending else F_(name)]

    return (
        [-F.coalesce(F_("patient_volume"), F.lit(0.0))]
        + nulls_last("avg_hours", True)
        + nulls_last("pct_within_target", True)
        + nulls_last("patient_volume", True)
        + nulls_last("target_hours")
        + nulls_last("oh_region")
        + nulls_last("peer_group")
        + nulls_last("period_date")
    )


def best_row_struct(payload: Sequence[str]) -> Column:
    """A struct of the order fields followed by `payload`; MIN of it picks the best row's payload."""
    keys = [k.alias(f"_k{i}") for i, k in enumerate(fact_order_key())]
    return F.struct(*keys, *[F_(p) for p in payload])
