"""What changed in the mart between two moments, for tools that load only changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens import config
from waitlens.operators.cleaning import clean_extract
from waitlens.operators.model import fact_table, mart_table

c = F.col
MEASURES = tuple(m[0] for m in config.MART_MEASURES)


def landed_before(df: DataFrame, moment: dt.datetime) -> DataFrame:
    """Rows that landed earlier than `moment`; landing times carry no zone."""
    return df.where(c("received_at") < F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz"))


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mart rows to insert, update or delete so that `before` becomes `after`.

    Deleted rows carry the measures they had, the others those of `after`.
    """
    old = before.select(*config.MART_GROUP, F.struct(*MEASURES).alias("old"))
    new = after.select(*config.MART_GROUP, F.struct(*MEASURES).alias("new"))
    both = old.join(new, list(config.MART_GROUP), "full_outer")
    change = F.when(c("old").isNull(), "insert").when(c("new").isNull(), "delete").when(~c("old").eqNullSafe(c("new")), "update")
    changed = both.withColumn("change", change).where("change is not null").withColumn("now", F.coalesce("new", "old"))
    return changed.select(*config.MART_GROUP, "now.*", "change")


def mart_changes(raw: DataFrame, aliases: DataFrame, labels: DataFrame, before: dt.datetime, after: dt.datetime) -> DataFrame:
    """Changes of the mart that the rows landed from `before` until `after` caused.

    Only hospital-months that such a row touches can differ, so only their rows
    are selected and pivoted again.
    """
    if before > after:
        raise ValueError(f"the first moment, {before}, is later than the second, {after}")
    month = ["hospital_key", "reporting_period"]
    landed = clean_extract(landed_before(raw, after), aliases, labels, keep=["received_at"])
    late = raw.where(c("received_at") >= F.lit(before.isoformat(sep=" ")).cast("timestamp_ntz"))
    touched = clean_extract(landed_before(late, after), aliases, labels).select(*month).distinct()
    rows = landed.join(touched, month, "left_semi")
    return table_changes(mart_table(fact_table(landed_before(rows, before))), mart_table(fact_table(rows)))
