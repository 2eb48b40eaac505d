"""Score text quality by its nearest labelled neighbours.

A text becomes a vector of two equal halves: its words, weighted by how few
documents hold them, and its form, which is how its characters follow each other
by kind and how often its words repeat. A singular value decomposition fitted on
a bounded sample of labelled texts maps such vectors to a small latent space.
Every document is compared with all labelled vectors there, exactly and in
blocks; the nearest vote with their similarity as weight.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from dataclasses import dataclass
from operator import add, eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = 32
EXTRA = 4
# Repeats are counted within so many words at a time, or every long text would seem repetitive.
WINDOW = 1000
FORM = KINDS * KINDS + EXTRA
WORD = re.compile(r"[^\W_]+")
# Words are numbered by a hash.
WORD_SLOTS = 1 << 16


def _kinds() -> np.ndarray:
    """The kind of each byte: control, line end, space, digit, capital, vowel, consonant, non-ASCII, or a punctuation mark."""
    kind = np.zeros(256, dtype=np.uint16)
    groups = ["\n", " \t\r", string.digits, string.ascii_uppercase, "aeiouy", "bcdfghjklmnpqrstvwxz"]
    for k, group in enumerate(groups, 1):
        kind[list(group.encode())] = k
    kind[128:] = 7
    for k, mark in enumerate(b".,;:!?'\"-()/|&%$#*@_=+<"):
        kind[mark] = 8 + k
    kind[list(b">[]{}\\^`~")] = 31
    return kind


BYTE_KINDS = _kinds()


def word_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and counts of a text's words and, beyond the Latin script, of their character pairs.

    Scripts without spaces have whole clauses as words, so the pairs stand for their words.
    """
    counts = Counter(WORD.findall((text or "").lower()))
    pairs: Counter = Counter()
    for word, n in counts.items():
        if not word.isascii() and max(word) > "\u024f":
            for pair in map(add, word, word[1:]):
                pairs[pair] += n
    counts.update(pairs)
    numbers = np.fromiter((crc32(w.encode()) for w in counts), np.int64, len(counts)) % WORD_SLOTS
    slots, at = np.unique(numbers, return_inverse=True)
    return slots, np.bincount(at, weights=np.fromiter(counts.values(), np.float64, len(counts)), minlength=len(slots))


def features(text: str | None) -> np.ndarray:
    """Unit vector of square-rooted shares of character-kind pairs, repeated words and text length."""
    data = (text or "").encode("utf-8", "surrogatepass")
    kinds = BYTE_KINDS[np.frombuffer(b"\n" + data + b"\n", dtype=np.uint8)]
    out = np.zeros(FORM, dtype=np.float32)
    out[: KINDS * KINDS] = np.bincount(kinds[:-1].astype(np.int64) * KINDS + kinds[1:], minlength=KINDS * KINDS) / (len(kinds) - 1)
    words = data.split()
    n = max(len(words), 1)
    out[-4] = sum(map(eq, words, words[1:])) / n
    out[-3] = 1 / (1 + len(words))
    distinct = sum(len(set(words[k : k + WINDOW])) for k in range(0, len(words), WINDOW))
    out[-2] = 0.1 * (1 - distinct / n) if words else 0
    out[-1] = 0.5 if not words else 0
    out = np.sqrt(out)
    return out / np.linalg.norm(out)


def text_vector(text: str | None, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's vector: its form, then its words weighted by `rarity`."""
    form = features(text)
    own = np.flatnonzero(form)
    slots, counts = word_counts(text)
    words = (1 + np.log(counts)) * rarity[slots]
    words /= max(np.linalg.norm(words), 1e-9)
    return np.concatenate([own, FORM + slots]).astype(np.int32), np.concatenate([form[own], words]).astype(np.float32)


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Weight of every word number: the log of how few of all `docs` hold it."""

    def run(batches):
        held, n = np.zeros(WORD_SLOTS + 1, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                held[word_counts(text.as_py())[0]] += 1
            n += batch.num_rows
        held[WORD_SLOTS] = n
        slots = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(held[slots])], names=["slot", "n"])

    table = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(WORD_SLOTS + 1)
    held[table.slot.to_numpy(dtype=np.int64)] = table.n
    return 1 + np.log((1 + held[-1]) / (1 + held[:-1]))


def latent_axes(rows: np.ndarray, places: np.ndarray, values: np.ndarray, n: int, dims: int) -> np.ndarray:
    """The first `dims` right singular vectors of a sparse matrix of `n` rows, by subspace iteration."""
    width = FORM + WORD_SLOTS
    times = lambda at, to, size, m: np.stack([np.bincount(to, weights=values * c[at], minlength=size) for c in m.T], axis=1)
    axes = np.random.default_rng(0).normal(size=(width, min(dims + 8, n)))
    for _ in range(5):
        left = np.linalg.qr(times(places, rows, n, axes))[0]
        axes = np.linalg.qr(times(rows, places, width, left))[0]
    _, _, turn = np.linalg.svd(times(places, rows, n, axes), full_matrices=False)
    return np.ascontiguousarray((axes @ turn.T)[:, :dims].astype(np.float32))


@dataclass
class NeighbourVote:
    """Labelled unit vectors in the latent space, and the map into it."""

    rarity: np.ndarray
    project: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        low = np.stack([values @ self.project[places] for places, values in vectors])
        return low / np.maximum(np.linalg.norm(low, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Similarity-weighted share of label 1 among each text's nearest labelled vectors."""
        if not len(self.vectors):
            return np.full(len(texts), 0.5)
        alike = self.latent([text_vector(t, self.rarity) for t in texts]) @ self.vectors.T
        k = min(self.neighbours, alike.shape[1])
        nearest = np.argpartition(-alike, k - 1, axis=1)[:, :k]
        weights = np.exp(20 * (np.take_along_axis(alike, nearest, axis=1) - 1).astype(np.float64))
        return np.clip((weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1), 0, 1)


def _vectors(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def run(batches):
        for batch in batches:
            rows = [text_vector(t.as_py(), shared.value) for t in batch.column(1)]
            columns = [pa.array([r[k].tobytes() for r in rows], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["label", "places", "weights"])

    return docs.select(F.col("label").cast("int"), "text").mapInArrow(run, "label int, places binary, weights binary")


def train_quality_vote(docs: DataFrame, labels: DataFrame, per_label: int = 2_000, dims: int = 48, neighbours: int = 15) -> NeighbourVote:
    """Fit on at most `per_label` texts of either label, chosen by a hash of `doc_id`.

    `labels` has `doc_id` and `label` (0 or 1; other values are left out) and
    should hold only rows that may be learned from. How rare a word is counts
    over all of `docs`, labelled or not.
    """
    rarity = word_rarity(docs)
    chosen = [labels.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for v in (0, 1)]
    chosen = chosen[0].union(chosen[1]).select("doc_id", "label")
    table = _vectors(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), rarity).toPandas()
    vectors = [(np.frombuffer(p, np.int32), np.frombuffer(w, np.float32)) for p, w in zip(table.places, table.weights)]
    if not vectors:
        return NeighbourVote(rarity, np.zeros((FORM + WORD_SLOTS, 1), np.float32), np.empty((0, 1), np.float32), np.empty(0), neighbours)
    rows = np.repeat(np.arange(len(vectors)), [len(p) for p, _ in vectors])
    places, values = (np.concatenate(part) for part in zip(*vectors))
    vote = NeighbourVote(rarity, latent_axes(rows, places, values, len(vectors), dims), np.empty(0), table.label.to_numpy(), neighbours)
    vote.vectors = vote.latent(vectors)
    return vote


def score_quality(docs: DataFrame, vote: NeighbourVote, threshold: float = 0.3, block: int = 256) -> DataFrame:
    """Score every row's whole `text`: `doc_id`, `score` (0 to 1, higher is better), `predicted` (1 from `threshold` on).

    Missing and empty texts are scored as texts without words. Without any
    labelled text every score is 0.5. Repeated rows are scored each for itself;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vote)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, block):
                part = batch.slice(start, block)
                scores = shared.value.score(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
