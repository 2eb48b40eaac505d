"""Remove lines that many documents share, keeping each in one document.

Lines are compared by a 128-bit hash of their key. A first pass counts, over all
documents, how many hold each key and which is the last; it reduces the lines of
each bucket of documents before anything is summed, so that the commonest line
sends one row per bucket. The keys found often enough go to the buckets that
hold them. There a minimal perfect hash numbers a bucket's keys and indexes two
flat arrays, fingerprints and last documents, which every document of the bucket
probes. No line is ever joined to a line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.perfect_hash import PerfectHash
from waitlens.llm.storage import unused_name, write_table

ASCII_SPACE = " \t\n\v\f\r"


def long_line_hashes(text: str | None, min_chars: int) -> tuple[list[int], np.ndarray]:
    """Numbers of a text's lines whose key has `min_chars` code points, and the keys' hashes in two halves.

    A key is the line without ASCII white space at its ends and with A-Z in lower case.
    """
    numbers, digests = [], []
    for k, line in enumerate((text or "").split("\n")):
        if len(line) >= min_chars and len(key := line.strip(ASCII_SPACE)) >= min_chars:
            numbers.append(k)
            digests.append(xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower()))
    return numbers, np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text", bucket_chars: int = 2_000_000
) -> DataFrame:
    """Drop lines whose key at least `min_docs` documents hold, except in the largest `id_col` holding it.

    Returns the table with `text_col` changed and the columns `n_lines` (before)
    and `n_dropped`, which replace input columns of those names. A missing or
    empty text is one empty line and becomes or stays empty. Rows repeating an
    id count as documents of their own, and all those with the largest id keep
    the line; a missing id counts as smallest. Other columns pass unchanged.

    `bucket_chars` is the text one task holds at a time, apart from longer documents;
    rows are dealt to buckets one by one, so a row landed many times fills none.
    """
    total = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    bucket = unused_name(docs, "bucket")
    n_buckets = total // bucket_chars + 1
    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_buckets)).cast("long")
    docs = write_table(docs.drop("n_lines", "n_dropped").withColumn(bucket, spread), "documents-in-buckets")

    def keys(batches):
        for batch in batches:
            found = [np.unique(long_line_hashes(t.as_py(), min_chars)[1], axis=0) for t in batch.column(2)]
            row = np.repeat(np.arange(len(found)), [len(f) for f in found])
            both = np.concatenate([*found, np.empty((0, 2), "<u8")]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(both[:, 0]), pa.array(both[:, 1])], names=["at", "id", "h1", "h2"])

    lines = docs.select(F.col(bucket).alias("at"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    lines = lines.mapInArrow(keys, "at long, id long, h1 long, h2 long")
    held = write_table(lines.groupBy("at", "h1", "h2").agg(F.count("*").alias("n"), F.max("id").alias("last")), "line-keys")
    common = held.groupBy("h1", "h2").agg(F.sum("n").alias("n"), F.max("last").alias("last")).where(F.col("n") >= min_docs)
    common = held.select("at", "h1", "h2").join(common.drop("n"), ["h1", "h2"]).withColumnRenamed("at", bucket)

    place, id_place = docs.columns.index(text_col), docs.columns.index(id_col)

    def probe(own: pa.Table, shared: pa.Table) -> pa.Table:
        h1, h2 = (shared.column(c).to_numpy().view(np.uint64) for c in ("h1", "h2"))
        last = shared.column("last").fill_null(np.iinfo(np.int64).min).to_numpy()
        index = PerfectHash(h1, h2)
        number = index.number(h1, h2)
        fingerprints, keepers = np.empty_like(h2), np.empty_like(last)
        fingerprints[number], keepers[number] = h2, last
        texts, n_lines, n_dropped = [], [], []
        for doc_id, text in zip(own.column(id_place).to_pylist(), own.column(place)):
            text = text.as_py()
            at, hashes = long_line_hashes(text, min_chars)
            gone: set[int] = set()
            if at and index.size:
                number = index.number(hashes[:, 0], hashes[:, 1])
                known = (number >= 0) & (fingerprints[number] == hashes[:, 1])
                later = keepers[number] > (np.iinfo(np.int64).min if doc_id is None else int(doc_id))
                gone = {k for k, drop in zip(at, known & later) if drop}
            lines = (text or "").split("\n")
            texts.append("\n".join(line for k, line in enumerate(lines) if k not in gone) if gone else text)
            n_lines.append(len(lines))
            n_dropped.append(len(gone))
        own = own.set_column(place, text_col, pa.array(texts, pa.string()))
        return own.drop_columns([bucket]).append_column("n_lines", pa.array(n_lines, pa.int64())).append_column("n_dropped", pa.array(n_dropped, pa.int64()))

    schema = docs.drop(bucket).withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    return docs.groupBy(bucket).cogroup(common.groupBy(bucket)).applyInArrow(probe, schema)
