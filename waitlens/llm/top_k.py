"""Exact top-k search by inner product over a pivot-distance index.

With one more coordinate that gives all vectors the same length, the largest inner
product is the smallest distance. Every vector is keyed by its nearest pivot and
its distance to it, and the table is stored in that order, so a run of rows is an
annulus around a pivot. A query visits annuli in the order of the best score that
the triangle inequality allows there, and stops once that cannot reach its k-th.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.llm.storage import write_table


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """`vec_id`, `v` (floor of scaled components, as packed doubles) and `squared` length of every complete finite vector."""

    def run(batches):
        for batch in batches:
            ids, rows, squared = [], [], []
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                v = np.array(vector.as_py() or [np.nan], dtype=np.float64)
                if np.isfinite(v).all():
                    v = np.floor(v * scale)
                    ids.append(vec_id)
                    rows.append(v.tobytes())
                    squared.append(float(v @ v))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.binary()), pa.array(squared, pa.float64())], names=["vec_id", "v", "squared"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, "vec_id long, v binary, squared double")


def matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(len(column), -1)


def best(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best (query, score, id) of each query, ties to the smaller id."""
    order = np.lexsort((vec_id, -score, query))
    query, score, vec_id = query[order], score[order], vec_id[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return query[keep], score[keep], vec_id[keep]


class Search:
    """The best rows so far of a set of queries; `bounds` are scores that each query's k best are known to reach."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, bounds: np.ndarray, far: float, pivots: np.ndarray, k: int):
        self.queries, self.query_ids, self.k = queries, query_ids, k
        self.kth = bounds.copy()
        self.reach = (queries**2).sum(axis=1) + far
        self.to_pivot = np.sqrt(np.maximum(self.reach[:, None] - 2 * queries @ pivots.T, 0))
        self.top = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))

    def visit(self, annuli: list[tuple]) -> None:
        """Search `annuli` (pivot, least and largest distance, ids, vectors), the most promising first."""
        gap = np.stack([np.maximum(0, np.maximum(low - self.to_pivot[:, p], self.to_pivot[:, p] - high)) for p, low, high, *_ in annuli], axis=1)
        promise = (self.reach[:, None] - gap**2) / 2 + 1e-6 * self.reach[:, None]  # the slack covers rounding
        for a in np.argsort(-promise.max(axis=0)):
            open_ = np.flatnonzero(promise[:, a] >= self.kth)
            if not len(open_):
                continue
            ids, rows = annuli[a][3:]
            scores = self.queries[open_] @ rows.T
            scores[self.query_ids[open_][:, None] == ids] = -np.inf
            enough = np.partition(scores, -self.k, axis=1)[:, -self.k] if scores.shape[1] > self.k else np.full(len(open_), -np.inf)
            q, r = np.nonzero((scores >= np.maximum(enough, self.kth[open_])[:, None]) & (scores > -np.inf))
            top = [np.concatenate(pair) for pair in zip(self.top, (open_[q], scores[q, r], ids[r]))]
            self.top = best(*top, self.k)
            query, count = np.unique(self.top[0], return_counts=True)
            last = np.cumsum(count) - 1
            full = query[count == self.k]
            self.kth[full] = np.maximum(self.kth[full], self.top[1][last[count == self.k]])


def top_k_inner_products(
    vectors: DataFrame, is_query, k: int = 5, n_pivots: int = 64, sample: int = 4_096, block: int = 20_000, annulus_rows: int = 512,
    growth: int = 16, first_part: int = 250_000,
) -> DataFrame:
    """For each row of `vectors` (`vec_id`, `embedding`) that fulfils `is_query`, the k other rows with the largest inner products.

    Returns `query_id`, `rank` (from 1), `vec_id` and `score`, the integer inner
    product of the components' floor(256 x); ties go to the smaller `vec_id`, and a
    query with fewer than k other rows gets all. Vectors that are null or empty or
    hold a null or non-finite component take no part; vectors of each length are
    searched by themselves. A row never matches one of its own id. Other columns are ignored.

    Pivots come from at most `sample` rows of a length; every row is indexed. Queries are
    shipped to the index in blocks of at most `block`. Each block first searches a small
    part of the index, then parts `growth` times as large, up to all of it: the k-th score
    of one part is the bound below which the next returns nothing, so a query gets about
    k times `growth` rows back from each, however large the table is.
    """
    spark = vectors.sparkSession
    stored = write_table(quantized(vectors), "vectors")
    sizes = stored.groupBy(F.octet_length("v").alias("size")).agg(F.max("squared").alias("far"), F.count("*").alias("n")).collect()
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for size in sizes:
        own = stored.where(F.octet_length("v") == size["size"])
        found = found.union(search_one_length(own, is_query, size.far, size.n, k, n_pivots, sample, block, annulus_rows, growth, first_part))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def search_one_length(stored, is_query, far, n_rows, k, n_pivots, sample, block, annulus_rows, growth, first_part) -> DataFrame:
    """Candidates `query_id`, `vec_id`, `score` among `stored` vectors of one length, each query's k best included."""
    spark = stored.sparkSession
    schema = "query_id long, vec_id long, score long"
    chosen = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("v").toPandas().v
    pivots = np.unique(np.frombuffer(b"".join(map(bytes, chosen)), dtype=np.float64).reshape(len(chosen), -1), axis=0)
    pivots = pivots[np.random.default_rng(0).permutation(len(pivots))[:n_pivots]]
    lift = np.sqrt(np.maximum(far - (pivots**2).sum(axis=1), 0))

    def key(batches):
        for batch in batches:
            rows, squared = matrix(batch.column(1)), batch.column(2).to_numpy()
            height = np.sqrt(np.maximum(far - squared, 0))
            apart = np.sqrt(np.maximum(2 * far - 2 * (rows @ pivots.T + height[:, None] * lift), 0))
            nearest = apart.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(nearest, pa.int32()), pa.array(apart[np.arange(len(rows)), nearest])], names=["vec_id", "v", "pivot", "distance"])

    keyed = stored.mapInArrow(key, "vec_id long, v binary, pivot int, distance double")
    index = write_table(keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance"), "pivot-index")
    asked = stored.where(is_query).select("vec_id", "v")
    blocks = asked.count() // block + 1
    parts = [1]  # one row in so many is searched
    while n_rows // parts[0] > first_part:
        parts.insert(0, parts[0] * growth)
    found = spark.createDataFrame([], schema)
    for number in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toPandas()
        if not len(own):
            continue
        queries = np.frombuffer(b"".join(map(bytes, own.v)), dtype=np.float64).reshape(len(own), -1)
        bounds = np.full(len(own), -np.inf)
        for part in parts:
            shared = spark.sparkContext.broadcast((queries, own.vec_id.to_numpy(), bounds))

            def search(batches, shared=shared):
                state = Search(*shared.value, far, pivots, k)
                for batch in batches:
                    pivot, distance = batch.column(2).to_numpy(), batch.column(3).to_numpy()
                    ids, rows = batch.column(0).to_numpy(), matrix(batch.column(1))
                    starts = np.flatnonzero(np.diff(pivot, prepend=-1))
                    cuts = sorted({*starts, *(c for a, b in zip(starts, [*starts[1:], len(ids)]) for c in range(a, b, annulus_rows)), len(ids)})
                    if annuli := [(pivot[a], distance[a], distance[b - 1], ids[a:b], rows[a:b]) for a, b in zip(cuts, cuts[1:])]:
                        state.visit(annuli)
                query, score, vec_id = state.top
                yield pa.RecordBatch.from_arrays([pa.array(state.query_ids[query]), pa.array(vec_id), pa.array(score.astype(np.int64))], names=["query_id", "vec_id", "score"])

            rows = index.where(F.pmod(F.xxhash64("vec_id", F.lit(part)), F.lit(part)) == 0)
            best_rows = write_table(rows.mapInArrow(search, schema), "found")
            if part > 1:
                order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
                kth = best_rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select("query_id", "score").toPandas()
                bounds = own.vec_id.map(dict(zip(kth.query_id, kth.score.astype(float)))).fillna(-np.inf).to_numpy()
        found = found.union(best_rows)
    return found
