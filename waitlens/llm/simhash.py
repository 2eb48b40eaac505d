"""Near-duplicate documents by 64-bit SimHash fingerprints.

Links between fingerprints are found by a generalised pigeonhole. Correlated bits
go into the same partition of the 64 bits. Each partition gets a threshold of its
own such that two fingerprints within `max_bits` differ by no more than that in at
least one partition. A dynamic programme chooses the thresholds with the fewest
expected candidates and probes, from how often each bit is set in all documents.

Every fingerprint is filed under its value in each partition, and under the
values within the threshold of it. Fingerprints under one value are compared, and
what leaves a value is a set of links that connects what is linked there, so a
group of thousands of near copies yields thousands of links, not millions.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.components import connected_components
from waitlens.llm.storage import write_table

BITS = 64
SEED = 42
# Filing a fingerprint under one more key, which is shuffled and sorted, costs about as much as comparing this many pairs.
COMPARISONS_PER_PROBE = 10


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a whole text over word shingles, repeats included; a bit is 1 if set in over half the hashes.

    Words are split at ASCII white space, with A-Z in lower case. A text of fewer
    words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    k = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), (ends[k - 1 :] - 1).tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """`doc_id` and the fingerprint's 64 bits as a signed long, `fp`."""

    def run(batches):
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype="<u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def _bits(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(fps.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_statistics(fps: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits i and j both set (64 x 64)."""

    def run(batches):
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        i, j = np.indices(both.shape)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(i, -1)), pa.array(np.append(j, -1)), pa.array(np.append(both, n))], names=["i", "j", "n"])

    out, total = np.zeros((BITS, BITS)), 0
    for r in fps.select("fp").mapInArrow(run, "i long, j long, n double").groupBy("i", "j").agg(F.sum("n").alias("n")).collect():
        if r.i < 0:
            total = int(r.n)
        else:
            out[r.i, r.j] = r.n
    return total, out


def correlated_partitions(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal parts, each grown from one bit by those most correlated with the part."""
    p = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs((both / max(total, 1) - np.outer(p, p)) / np.outer(spread, spread))
    left, out = list(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        part = [left.pop(0)]
        while len(part) < size:
            part.append(left.pop(int(np.argmax(related[np.ix_(part, left)].sum(axis=0)))))
        out.append(sorted(part))
    return out


def thresholds(total: int, p: np.ndarray, partitions: list[list[int]], max_bits: int) -> tuple[float, list[int]]:
    """Expected cost and the cheapest thresholds; -1 leaves a partition out.

    By the pigeonhole principle, thresholds plus one must add up to `max_bits` plus one.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in partitions:
        apart = np.array([1.0])  # chance of each distance in this partition, bits taken as independent
        for d in 2 * p[part] * (1 - p[part]):
            apart = np.convolve(apart, [1 - d, d])
        cost = [0.0]
        for t in range(max_bits + 1):
            probes = sum(comb(len(part), d) for d in range(t + 1)) if t <= len(part) else float("inf")
            cost.append(COMPARISONS_PER_PROBE * total * probes + total * total / 2 * apart[: t + 1].sum())
        nxt: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for more, c in enumerate(cost[: max_bits + 2 - used]):
                if used + more not in nxt or so_far + c < nxt[used + more][0]:
                    nxt[used + more] = (so_far + c, [*chosen, more - 1])
        best = nxt
    return best[max_bits + 1]


def plan_probes(fps: DataFrame, max_bits: int) -> list[tuple[list[int], int]]:
    """The cheapest (bits, threshold) pairs over 2 to `max_bits` + 1 partitions."""
    total, both = bit_statistics(fps)
    p = np.diag(both) / max(total, 1)
    options = []
    for parts in range(min(2, max_bits + 1), max_bits + 2):
        split = correlated_partitions(total, both, parts)
        cost, chosen = thresholds(total, p, split, max_bits)
        options.append((cost, [(bits, t) for bits, t in zip(split, chosen) if t >= 0]))
    return min(options, key=lambda x: x[0])[1]


def _mask(bits) -> np.uint64:
    return np.uint64(sum(1 << b for b in bits))


def _mix(values: np.ndarray, k: int) -> np.ndarray:
    """One 64-bit key for a value of partition k; equal keys of different values only cost a comparison."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def linked_within(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all of `fps` that a chain of differences up to `max_bits` connects."""
    links, left = [], fps
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= max_bits
            links += [(int(one), int(x)) for x in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def _links(max_bits: int, most: int | None):
    """Links among fingerprints that share a key, from rows sorted by key.

    Keys shared by more than `most` fingerprints are passed on instead, as rows with `key` set.
    """

    def out(a, b, key=None):
        n = len(a)
        keys = pa.nulls(n, pa.int64()) if key is None else pa.array(key.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), keys], names=["a", "b", "key"])

    def compare(keys, fps):
        edge = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        sizes = np.diff(edge)
        for k in np.flatnonzero(sizes > 32):
            own = np.unique(fps[edge[k] : edge[k + 1]])
            if links := linked_within(own, max_bits):
                yield out(*np.array(links, dtype=np.uint64).T.copy())
        at = np.flatnonzero(np.repeat(sizes <= 32, sizes))
        for lag in range(1, 32):
            at = at[at + lag < len(keys)]
            at = at[keys[at] == keys[at + lag]]
            if not len(at):
                break
            a, b = fps[at], fps[at + lag]
            near = (a != b) & (np.bitwise_count(a ^ b) <= max_bits)
            yield out(a[near], b[near])

    def run(batches):
        keys = fps = np.empty(0, np.uint64)
        passing = None
        for batch in batches:
            k, f = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
            if passing is not None:
                n = int(np.searchsorted(k != passing, True))
                yield out(f[:n], f[:n], k[:n])
                k, f = k[n:], f[n:]
                if not len(k):
                    continue
                passing = None
            keys, fps = np.concatenate([keys, k]), np.concatenate([fps, f])
            if not len(keys):
                continue
            last = len(keys) - int(np.argmax((keys != keys[-1])[::-1])) if keys[0] != keys[-1] else 0
            yield from compare(keys[:last], fps[:last])
            keys, fps = keys[last:], fps[last:]
            if most and len(keys) > most:
                yield out(fps, fps, keys)
                passing, keys, fps = keys[0], keys[:0], fps[:0]
        yield from compare(keys, fps)

    return run


def fingerprint_links(fps: DataFrame, max_bits: int, most_per_key: int = 50_000) -> DataFrame:
    """Links `a`, `b` between distinct fingerprints that connect all those within `max_bits` of each other.

    A key that more than `most_per_key` fingerprints share is dealt out in
    pairs of blocks of about half that size, so that no task holds a whole group.
    """
    plan = plan_probes(fps, max_bits)

    def file_under(batches):
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for k, (bits, most) in enumerate(plan):
                value = own & _mask(bits)
                yield pa.RecordBatch.from_arrays([pa.array(_mix(value, k).view(np.int64)), batch.column(0)], names=["key", "fp"])
                for flips in (c for d in range(1, most + 1) for c in combinations(bits, d)):
                    # of two fingerprints that differ in these bits, the one with the first bit unset probes
                    probing = own & _mask(flips[:1]) == 0
                    keys = _mix(value[probing] ^ _mask(flips), k)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(own[probing].view(np.int64))], names=["key", "fp"])

    filed = fps.select("fp").mapInArrow(file_under, "key long, fp long")
    schema = "a long, b long, key long"
    found = write_table(filed.repartition("key").sortWithinPartitions("key").mapInArrow(_links(max_bits, most_per_key), schema), "fingerprint-links")
    large = found.where("key is not null").select("key", F.col("a").alias("fp")).distinct()
    blocks = large.groupBy("key").agg(F.ceil(F.count("*") * 2 / most_per_key).alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = large.join(blocks, "key").select("key", "fp", own.alias("own"), other.alias("other"))
    dealt = dealt.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "fp")
    rest = dealt.repartition("key").sortWithinPartitions("key").mapInArrow(_links(max_bits, None), schema)
    return found.where("key is null").select("a", "b").union(rest.select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents (`doc_id`, `text`; other columns are ignored) whose fingerprints link, directly or through others.

    Returns `doc_id`, `fingerprint` (16 hex digits) and `component_id`, the
    smallest `doc_id` of the group. Texts without words, missing ones included,
    share fingerprint zero. Repeated rows are returned as often as they occur; a
    missing id is never a group's smallest unless it has no other.
    """
    own = write_table(fingerprints(docs, shingle_words), "fingerprints")
    distinct = write_table(own.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, max_bits))
    labelled = distinct.join(groups, distinct.fp == groups.node, "left").select("fp", "least", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    named = labelled.join(smallest, "component").select("fp", "component_id")
    return own.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
