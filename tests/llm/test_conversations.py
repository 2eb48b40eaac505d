"""Conversation repairs and prefix tries against plain loops; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from waitlens.llm import conversation_repair, conversation_trie
from waitlens.llm.conversation_repair import conversation_digests, examine_conversations, repair_conversations
from waitlens.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, cost string"
IDS = "conv_id long"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least (cost, audit) by trying every edit of every turn, from the left."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(at: int, state: str, inserted: int) -> tuple[int, str]:
        found = []
        if at == len(turns):
            if state in ("", "a"):
                return 0, ""
        else:
            role, fault = turns[at]
            found.append((3, "D", rest(at + 1, state, 0)))
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                found += [(extra, "K", rest(at + 1, role, 0))] if role in follows[state] else []
                found += [(2 + extra, "R", rest(at + 1, r, 0)) for r in follows[state] if r != "s"]
        if inserted < 2:
            found += [(2, "I", rest(at, r, inserted + 1)) for r in follows[state] if r != "s"]
        return min(((cost + more, edit + audit) for cost, edit, (more, audit) in found), default=(10**9, ""))

    return rest(0, "", 0)


def test_parsing_finds_the_cheapest_edits():
    rng = random.Random(1)
    for _ in range(400):
        turns = [(rng.choice(["s", "u", "u", "a", "a", "other"]), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(1, 9))]
        cells = conversation_repair.combine(conversation_repair.INSERTED, conversation_repair.span_cells(tuple(turns)))
        assert min(cells["", q] for q in ("", "a")) == cheapest(turns)


def test_repairs(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
        (2, 5, "assistant", "Hi!"), (2, 8, "user", "So"), (2, None, "system", "Be kind."),
        (3, 0, None, "What?"), (3, 1, "assistant", None), (3, 1, "assistant", None),
        (4, 0, "user", "Same."), (4, 1, "user", "Same."), (4, 2, "tool", "Result.\n"),
        (None, 0, "user", "Lost?"),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], TURNS).repartition(3)
    report = examine_conversations(df, spark.createDataFrame([(1,), (9,), (9,)], IDS))
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 0, 1, 1, 5, "KIKD"),
        3: (0, 2, 0, 0, 2, 9, "DDD"),
        4: (0, 0, 1, 0, 2, 5, "KDR"),
        9: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    repaired = repair_conversations(df, report)
    turns = sorted((tuple(r)[1:] for r in repaired.collect() if r.conv_id == 2), key=lambda r: r[0])
    assert turns == [(0, "system", "Be kind.", "K"), (1, "user", "", "I"), (2, "assistant", "Hi!", "K")]
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(repaired).collect()}
    assert digests[4] == hashlib.sha256(b"user:Same.\nassistant:Result.\n").hexdigest() and 3 not in digests and 9 not in digests
    assert examine_conversations(df.limit(0)).isEmpty() and repair_conversations(df.limit(0), report.limit(0)).isEmpty()


def test_a_long_conversation_is_parsed_in_blocks(spark):
    rows = [(1, i, ["user", "assistant"][i % 2], f"Turn {i}.", "") for i in range(20_001)]
    report = examine_conversations(spark.createDataFrame(rows, TURNS)).collect()
    assert [(r.cost, r.audit) for r in report] == [(2, "K" * 20_001 + "I")]


def brute_trie(turns: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, own in turns.items():
        for d in range(len(own) + 1):
            members.setdefault(tuple(own[:d]), []).append(conv_id)
    children: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    ends = lambda node: hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if len(turns[c]) == len(node)).encode()).hexdigest()
    return {
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node], ends(node))
        for node, m in members.items()
    }


def test_trie_matches_a_dictionary_of_beginnings(spark, monkeypatch):
    rng = random.Random(4)
    turns: dict[int, list] = {i: [(rng.choice(["user", ""]), rng.choice(["a", "b", "é", ""])) for _ in range(rng.randrange(6))] for i in range(200)}
    turns |= {300 + i: [("user", f"{i}")] * 3 for i in range(300)} | {700 + i: turns[7] for i in range(50)} | {-5: [("user", "0")] * 200}
    rows = [(c, i or None, r or None, t or None, "x") for c, own in turns.items() for i, (r, t) in enumerate(own)]
    df = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], TURNS)
    ids = spark.createDataFrame([(c,) for c in turns], IDS)
    expected = sorted(brute_trie(turns), key=str)
    assert sorted((tuple(r) for r in prefix_trie(df, ids).collect()), key=str) == expected
    monkeypatch.setattr(conversation_trie, "RANGE_BYTES", 3_000)  # many ranges, with nodes that reach over several
    assert sorted((tuple(r) for r in prefix_trie(df, ids).collect()), key=str) == expected
    assert prefix_trie(df.limit(0)).isEmpty()
