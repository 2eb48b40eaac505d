"""Find documents with equal texts by recipes of content-defined chunks.

A text is cut where its own bytes say so, and each chunk gets a 128-bit
identifier. Every distinct chunk is moved once, to the task that checks that its
identifier stands for nothing else; from then on a document is its recipe, the
short list of its chunks' identifiers in order, and equal recipes mean equal texts.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.storage import write_table

# A run of ASCII white space other than one plain space.
SPACES = re.compile(rb"[\t-\r][ \t-\r]*| [ \t-\r]+")
SHORTEST, AVERAGE, LONGEST = 1_024, 4_096, 32_768
HELD_BYTES = 64 * 2**20


def normalized(text: bytes | None) -> bytes:
    """UTF-8 text with every run of ASCII white space as one space; missing is empty."""
    return SPACES.sub(b" ", text or b"")


def chunks(data: bytes) -> list[bytes]:
    """`data` cut after places chosen by the eight bytes before them, so equal passages are cut alike wherever they stand."""
    if len(data) <= SHORTEST:
        return [data]
    mixed = np.empty(len(data) - 7, dtype=np.uint64)
    for k in range(8):
        own = np.frombuffer(data, dtype="<u8", offset=k, count=(len(data) - k) // 8)
        mixed[k::8] = own
    places = np.flatnonzero(mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40) < 2**24 // AVERAGE) + 8
    found, start = [], 0
    while len(data) - start > SHORTEST:
        k = int(np.searchsorted(places, start + SHORTEST))
        end = min(int(places[k]) if k < len(places) else len(data), start + LONGEST)
        found.append(data[start:end])
        start = end
    return [*found, data[start:]] if start < len(data) else found


def identifier(chunk: bytes, seed: int, id_bytes: int) -> bytes:
    return xxhash.xxh3_128_digest(chunk, seed=seed)[:id_bytes]


def has_shared_identifiers(texts: DataFrame, seed: int, id_bytes: int) -> bool:
    """Whether two different chunks of the one column of `texts` have one identifier."""

    def distinct(batches):
        seen, held = {}, 0
        for batch in batches:
            ids, contents = [], []
            for text in batch.column(0).cast(pa.binary()):
                for chunk in chunks(normalized(text.as_py())):
                    key = identifier(chunk, seed, id_bytes)
                    if seen.get(key) != chunk:
                        if held > HELD_BYTES:  # forgetting costs a repeated row, nothing else
                            seen, held = {}, 0
                        seen[key] = chunk
                        held += len(chunk)
                        ids.append(key)
                        contents.append(chunk)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(contents, pa.binary())], names=["id", "chunk"])

    found = texts.mapInArrow(distinct, "id binary, chunk binary").repartition("id").dropDuplicates()
    return found.groupBy("id").count().where("count > 1").count() > 0


def exact_duplicates(docs: DataFrame, id_bytes: int = 16) -> DataFrame:
    """Groups of rows whose whole `text` is equal once every run of ASCII white space is one space.

    Returns a row per row of `docs` (`doc_id`, `text`; other columns are ignored):
    `doc_id`, `keep_id` (the group's smallest id), `group_size`, `kept` and
    `text_sha256` of the normalized text in UTF-8. One row per group is kept, also
    among rows that repeat an id; missing ids come last. A missing text is empty,
    and all empty texts are equal.

    Should two chunks ever share an identifier of `id_bytes`, all chunks get new ones.
    """
    seed = 0
    while has_shared_identifiers(docs.select("text"), seed, id_bytes):
        seed += 1

    def recipes(batches):
        for batch in batches:
            texts = [normalized(t.as_py()) for t in batch.column(1).cast(pa.binary())]
            lists = [b"".join(identifier(c, seed, id_bytes) for c in chunks(t)) for t in texts]
            digests = [hashlib.sha256(t).hexdigest() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.binary()), pa.array(digests, pa.string())], names=["doc_id", "recipe", "text_sha256"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(recipes, "doc_id long, recipe binary, text_sha256 string")
    rows = write_table(rows.withColumn("row", F.monotonically_increasing_id()), "recipes")
    order = F.struct(F.isnull("doc_id").alias("missing"), F.col("doc_id").alias("id"), "row")
    groups = rows.groupBy("recipe").agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
    same = rows.join(groups, "recipe")  # adaptive execution splits the recipe of a large group
    return same.select("doc_id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
