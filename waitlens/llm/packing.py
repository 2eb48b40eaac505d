"""Pack tokenized documents into as few fixed-length training sequences as possible.

Best fit, bulk-synchronously. Documents and gaps are kept in size order. In each
step the longest documents still waiting are matched with their successor gaps,
the smallest gaps that hold them; the r-th document takes the r-th place, so no
two want the same one; the gaps shrink, and the next step follows. When no gap
fits, new sequences open.

Documents of one length are interchangeable, and so are gaps of one size. The
steps therefore run over counts per size, at most `capacity` of them however
large the corpus is, and yield runs: "documents r to s of length n lie in
sequences from q on, at offset o". The distributed part ranks the documents
within their length and looks up the run of each rank.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.llm.storage import write_table
from waitlens.llm.tokens import encoder

RUN_SCHEMA = "run_length long, first_rank long, n_pieces long, first_sequence long, per_sequence long, run_offset long"


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first."""
    first = n_tokens % capacity or capacity
    return [(0, first)] + [(s, capacity) for s in range(first, n_tokens, capacity)]


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit of `counts[length]` pieces per length; rows as in RUN_SCHEMA.

    The number of runs depends on `capacity` alone: a step splits at most one
    run of gaps, and each use at least halves a gap.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: runs of (first sequence, count)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, waiting = 0, counts[length]
        for size in range(length, capacity + 1):
            if not waiting:
                break
            fits = size // length
            if size == capacity:  # no gap is left that holds this length
                needed = -(-waiting // fits)
                found, opened = [(opened, needed)], opened + needed
            else:
                found = gaps.pop(size, [])
            for first, count in found:
                full = min(count, waiting // fits)
                rest = waiting % fits if full < count else 0
                for start, n, each in ((first, full, fits), (first + full, int(rest > 0), rest)):
                    if n:
                        runs.append((length, rank, n * each, start, each, capacity - size))
                        rank, waiting = rank + n * each, waiting - n * each
                        if size > each * length:
                            gaps[size - each * length].append((start, n))
                used = full + (rest > 0)
                if used < count:
                    gaps[size].append((first + used, count - used))
    return runs


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut those longer than `capacity`.

    `task` and `task_rank` number the pieces of one length within the task that made them.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def pieces(batches):
        coder, seen, task = encoder(vocabulary.value), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*coder.encode(text.as_py() or ""), end_id], dtype="<u4")
                for k, (start, length) in enumerate(cut(len(ids), capacity)):
                    own = ids[start : start + length]
                    rows.append((doc_id.as_py(), k, start, length, zlib.crc32(own.tobytes()), task, seen[length], own if keep_ids else None))
                    seen[length] += 1
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank", "ids")
            table = dict(zip(names, zip(*rows))) if rows else {n: [] for n in names}
            if not keep_ids:
                table.pop("ids")
            yield pa.RecordBatch.from_pandas(pd.DataFrame(table), schema=arrow, preserve_index=False)

    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    fields += [("task", pa.int32()), ("task_rank", pa.int64())] + [("ids", pa.list_(pa.int64()))] * keep_ids
    arrow = pa.schema(fields)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long" + ", ids array<long>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def pack_documents(
    docs: DataFrame, vocabulary_path: str | None = None, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False
) -> DataFrame:
    """Place every document (`doc_id`, `text`; other columns are ignored) in training sequences.

    A document is its token ids and `end_id`. Only documents longer than
    `capacity` are cut, with the short piece first. Returns a row per piece with
    its `sequence_id` and `offset`; `keep_ids` adds the token ids. A missing or
    empty text is a document of `end_id` alone; repeated rows are packed each
    for itself; an empty table gives no rows.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = write_table(token_pieces(docs, path, capacity, end_id, keep_ids), "token-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = write_table(by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rows = best_fit_runs(counts, capacity)
    runs = docs.sparkSession.createDataFrame(rows, RUN_SCHEMA)
    rank = F.col("before") + F.col("task_rank")
    within = F.col("rank") - F.col("first_rank")
    placed = (
        pieces.join(by_task.drop("n"), ["length", "task"])
        .withColumn("rank", rank)
        .join(F.broadcast(runs), (F.col("length") == F.col("run_length")) & within.between(0, F.col("n_pieces") - 1))
    )
    return placed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first_sequence") + F.floor(within / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("run_offset") + within % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"),
        *(["ids"] if keep_ids else []),
    )


def sequences(placed: DataFrame) -> DataFrame:
    """The token ids of each packed sequence, from `pack_documents(..., keep_ids=True)`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
