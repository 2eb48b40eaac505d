"""Alias lookup maintenance: following alias chains to their final canonical key.

Every round doubles the hops taken: an alias that still points to another alias
jumps to wherever that one points by now. A chain of n aliases is resolved after
log2(n) rounds, and what is open after the rounds that the longest possible
chain needs can only run in circles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.functions.text import entity_key
from waitlens.session import storage_root

c = F.col


def alias_chain_closure(aliases: DataFrame) -> DataFrame:
    """One row per alias: its final canonical key, the lookups taken, and whether it cycles."""
    storage_root(aliases.sparkSession)
    known = aliases.select(c("alias").alias("current"), F.lit(True).alias("_known"))
    start = aliases.select("alias", c("canonical").alias("current")).join(known, "current", "left")
    state = start.select("alias", "current", F.lit(1).cast("long").alias("hops"), c("_known").isNotNull().alias("open")).checkpoint()
    longest = state.where("open").count()
    for _ in range(longest.bit_length()):
        ahead = state.select(c("alias").alias("current"), c("current").alias("_target"), c("hops").alias("_more"), c("open").alias("_open"))
        moved = state.where("open").join(ahead, "current").select("alias", c("_target").alias("current"), (c("hops") + c("_more")).alias("hops"), c("_open").alias("open"))
        state = state.where("not open").union(moved).checkpoint()
        if state.where("open").isEmpty():
            break
    return state.select(
        "alias",
        F.when(~c("open"), c("current")).alias("final_canonical"),
        F.when(~c("open"), c("hops")).cast("int").alias("hops"),
        c("open").alias("cycle"),
    )


def repaired_aliases(aliases: DataFrame) -> DataFrame:
    """The alias lookup as hospital names are matched, each alias leading to the end of its chain.

    Blank entries and aliases that run in circles are left out. Of entries whose
    aliases become equal, the one with the smallest canonical counts.
    """
    named = aliases.select(entity_key("alias").alias("alias"), entity_key("canonical").alias("canonical"))
    single = named.where("alias <> '' and canonical <> ''").groupBy("alias").agg(F.min("canonical").alias("canonical"))
    return alias_chain_closure(single).where("not cycle").select("alias", c("final_canonical").alias("canonical"))
