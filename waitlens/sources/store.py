"""Stored tables: replace a Parquet table with a query result and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite_table(df: DataFrame, path: str, view: str | None = None) -> DataFrame:
    """Write `df` to `path`, replacing any earlier version, and return the stored table.

    Reading the written files back cuts the lineage, so later steps start from
    the stored rows instead of recomputing the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    if view:
        stored.createOrReplaceTempView(view)
    return stored
