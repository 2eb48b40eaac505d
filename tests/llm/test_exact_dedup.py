"""Exact duplicates against a dictionary of normalized texts; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from waitlens.llm.exact_dedup import LONGEST, chunks, exact_duplicates

DOCS = "doc_id long, text string, recipe string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(['river', 'stone', 'lamp', 'ré'])}{rng.randrange(900)}" for _ in range(n))


def test_chunks_cut_shared_passages_alike():
    shared = words(1, 20_000).encode()
    first, second = chunks(b"another beginning " + shared), chunks(shared + b" end")
    assert b"".join(first) == b"another beginning " + shared
    assert len(set(first) & set(second)) >= len(first) - 2
    assert max(map(len, chunks(b"ab" * 100_000))) <= LONGEST and b"".join(chunks(b"a" * 99_999)) == b"a" * 99_999
    assert chunks(b"") == [b""]


@pytest.mark.parametrize("id_bytes", [16, 2])
def test_groups_match_a_dictionary(spark, id_bytes):
    """With identifiers of two bytes some chunks share one at first and all are numbered again."""
    long_text = words(2, 40_000)
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a b", " a b", "a\x0bb", long_text, long_text.replace(" ", "\r\n"), long_text + ".", "." + long_text]
    texts += [words(i % 7, 300) for i in range(40)]
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)] + [(3, "a b", "x"), (3, "a b", "x"), (None, "a b", None), (None, "alone", None)]
    got = exact_duplicates(spark.createDataFrame(rows, DOCS).repartition(5), id_bytes).collect()
    groups: dict[str, list] = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == sorted(expected, key=str)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_no_documents(spark):
    assert exact_duplicates(spark.createDataFrame([], DOCS)).isEmpty()
