"""Prepare a document corpus for language-model training, in five stages.

Each stage takes the session, the documents that the one before kept, and the
folder of landed tables. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm import decontamination, language, line_dedup, packing, simhash
from waitlens.llm.storage import unused_name, write_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays unclear."""
    return language.keep_identified(docs, language.train_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that five or more documents share in one of them only."""
    own = {c: unused_name(docs, f"given_{c}") for c in docs.columns if c.lower() in ("n_lines", "n_dropped")}  # not to be replaced
    kept = line_dedup.drop_repeated_lines(docs.withColumnsRenamed(own)).drop("n_lines", "n_dropped")
    kept = kept.withColumnsRenamed({name: c for c, name in own.items()})
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, missing ids last."""
    key = unused_name(docs, "row_key")  # an id may be missing or repeated
    rows = write_table(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash.near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    order = F.struct(F.isnull("doc_id").alias("missing"), F.col("doc_id").alias("id"), F.col(key).alias("row"))
    ranked = groups.join(rows.select(F.col(key).alias("doc_id"), order.alias("first")), "doc_id")
    kept = ranked.groupBy("component_id").agg(F.min("first").alias("first")).select(F.col("first.row").alias(key))
    return rows.join(kept, key, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows whose text holds a benchmark item."""
    return decontamination.without_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, storing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = write_table(stage(spark, docs, sf_dir), "kept-" + name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
