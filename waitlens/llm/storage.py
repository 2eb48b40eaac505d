"""Tables that a job writes once and reads several times."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from waitlens.session import storage_root


def fresh_dir(df: DataFrame, name: str) -> str:
    """A new folder under the cluster's shared storage."""
    return f"{storage_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = fresh_dir(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
