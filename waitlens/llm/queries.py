"""The corpus operators over a folder of landed tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm import decontamination, exact_dedup, html_text, language, licenses, line_dedup, packing, quality, simhash, top_k, warc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(parts: int) -> F.Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page, read the archives back and return each record's payload size, digest and role."""
    return warc.payload_facts(warc.read_records(warc.write_archives(read_table(spark, data_dir, "pages"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents; fold 0 of 5 is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    vote = quality.train_quality_vote(docs, labels.where(fold(5) != 0))
    return quality.score_quality(docs, vote).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in training sequences of at most 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once lines that five or more documents share stay in one of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most four bits, directly or through others."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; fold 2 of 4 is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.where(fold(4) != 2))
    return language.identify_languages(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k.top_k_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or nearly so."""
    return decontamination.benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal apart from white space, and the one of each that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
