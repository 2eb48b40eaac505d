"""Picking the few rows of a large table that belong to given keys, without shuffling the others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

c = F.col

# The filter has 2^20 words of 64 bits, whatever the number of keys.
WORDS = 1 << 20


def rows_with_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The `rows` whose `on` columns occur in `keys`, as a left semi join gives them.

    Every key sets one bit of a filter of bounded size, which all tasks get. Rows whose bit
    is not set have no key and go where they are read; the join then decides on the rest.
    """
    key_hash = F.xxhash64(*on)
    word, bit = key_hash.bitwiseAND(F.lit(WORDS - 1)), F.shiftrightunsigned(key_hash, 58).cast("int")
    marks = keys.select(word.alias("_word"), F.expr("1L").alias("_one"), bit.alias("_bit"))
    marks = marks.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(_one, _bit)")).alias("_bits"))
    marked = rows.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(marks), "_word").where("getbit(_bits, _bit) = 1")
    # Spark would move a semi join before the filter, and so shuffle every row.
    return marked.join(keys.select(*on).distinct(), list(on)).select(*rows.columns)
