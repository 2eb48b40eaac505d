"""Repair the structure of conversations by weighted interval parsing.

A sound conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. The grammar is in Chomsky normal form: for any two states p
and q a symbol [p, q] derives the spans of turns that, once repaired, lead from p
to q; [p, q] is [p, r] next to [r, q], or the edit of one turn with any turns
inserted around it. A span's cell holds the least (cost, audit) of each symbol, and
cells are combined bottom-up, spans of one turn first, then of two, of four and so
on. Where a span is cut makes no difference, as every state may stand at the cut,
so one cut per span is enough and a long conversation costs time in proportion.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
# The state is the initial of the last role written; these may follow it.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLOCK = 4_096

Cells = dict[tuple[str, str], tuple[int, str]]

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "conv_id long, position long, role string, text string, edit string"


def combine(left: Cells, right: Cells) -> Cells:
    """The cells of two spans that stand side by side."""
    found: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for (start, q), (more, rest) in right.items():
            known = found.get((p, q))
            if start == r and (known is None or cost + more <= known[0]) and (known is None or (cost + more, audit + rest) < known):
                found[p, q] = (cost + more, audit + rest)
    return found


def insertions() -> Cells:
    """The fewest inserted user and assistant turns that lead from one state to another."""
    found: Cells = {(p, p): (0, "") for p in NEXT}
    one = found | {(p, q): (INSERT_COST, INSERT) for p in NEXT for q in NEXT[p] if q in ROLES}
    for _ in NEXT:
        found = combine(found, one)
    return found


INSERTED = insertions()


@lru_cache(maxsize=None)
def turn_cells(role: str, fault: str) -> Cells:
    """The cells of one turn, by the initial of its role and its fault."""
    edits: Cells = {(p, p): (DELETE_COST, DELETE) for p in NEXT}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        edits |= {(p, q): (REROLE_COST + extra, REROLE) for p in NEXT for q in NEXT[p] if q in ROLES}
        edits |= {(p, role): (extra, KEEP) for p in NEXT if role in NEXT[p]}
    return combine(combine(INSERTED, edits), INSERTED)


@lru_cache(maxsize=1_000)
def span_cells(turns: tuple[tuple[str, str], ...]) -> Cells:
    """The cells of a span of turns, combined by span length."""
    spans = [turn_cells(*turn) for turn in turns]
    while len(spans) > 1:
        pairs = [combine(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[2 * len(pairs) :]
    return spans[0]


class Conversation:
    """What is known of one conversation while its turns pass in order; texts are not held."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.numbers, self.first, self.last = 0, 0, None, None
        self.role: str | None = None
        self.seen: set[bytes] = set()
        self.waiting: list[tuple[str, str]] = []
        self.cells = INSERTED

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        initial = role[:1]
        self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
        self.role = initial
        own = hashlib.blake2b(f"{len(role)} {role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        stripped = text.rstrip(ASCII_SPACE)
        fault = "blank" if not stripped else "duplicate" if own in self.seen else "truncated" if stripped[-1] not in ".!?" else ""
        self.seen.add(own)
        if fault:
            self.faults[fault] += 1
        self.waiting.append((initial if initial in ("s", "u", "a") else "other", fault))
        if len(self.waiting) == BLOCK:
            self.parse()

    def parse(self) -> None:
        if self.waiting:
            self.cells = combine({k: v for k, v in self.cells.items() if k[0] == ""}, span_cells(tuple(self.waiting)))
            self.waiting = []

    def report(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        self.parse()
        cost, audit = min(self.cells["", q] for q in COMPLETE)
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, cost, audit)


def arrow_schema(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, ddl.split(", "))])


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def in_order(turns: DataFrame, first: DataFrame) -> DataFrame:
    """Each conversation's turns on end, after its row of `first` (`conv_id`, `head`), which carries no turn."""
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    turns = turns.select(F.col("conv_id").cast("long"), F.lit(None).cast("string").alias("head"), F.lit(True).alias("is_turn"), F.col("turn").cast("long"), text("role"), text("text"))
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("turn", "long"), ("role", "string"), ("text", "string"))]
    every = turns.union(first.select(F.col("conv_id").cast("long"), "head", F.lit(False).alias("is_turn"), *nothing))
    return every.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")


def examine_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are ignored.
    `conversations` may name further `conv_id`s, which may have no turns. Turns are
    taken by number, missing numbers first, and those of one number by role and text.

    A turn is `blank` (nothing but ASCII white space, or missing), else `duplicate`
    (role and text stood earlier), else `truncated` (does not end in `.`, `!` or `?`).
    `gaps` are numbers missing between the first and the last, `illegal` pairs of
    neighbours whose roles do not follow each other. Edits are K (keep), R (give it
    the role user or assistant, 2), D (delete, 3; blank and duplicate turns must go)
    and I (insert an empty turn, 2); a truncated turn that stays costs 1. `audit` lists
    them in order, the first by ASCII among the cheapest. A missing or unknown role can't
    be kept; turns without `conv_id` are one conversation; an empty table gives no rows.

    A conversation's turns pass one after another and only their digests are held.
    """
    schema = arrow_schema(REPORT)

    def run(batches):
        current = None
        for batch in batches:
            done = []
            for conv_id, _, is_turn, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.report())
                    current = Conversation(conv_id)
                if is_turn:
                    current.add(turn, role, text)
            yield batch_of(done, schema)
        if current:
            yield batch_of([current.report()], schema)

    ids = (conversations if conversations is not None else turns.limit(0)).select("conv_id").distinct()
    return in_order(turns, ids.withColumn("head", F.lit(None).cast("string"))).mapInArrow(run, REPORT)


def repair_conversations(turns: DataFrame, report: DataFrame) -> DataFrame:
    """Carry out the edits that `examine_conversations` found for the same `turns`.

    Returns the turns that stand afterwards: `conv_id`, `position` (from 0), `role`,
    `text` and `edit` (K, R or I). The turns of a conversation lie in one partition, in order.
    """
    schema = arrow_schema(TURNS)

    def run(batches):
        conv_id, audit, at, position, state = None, "", 0, 0, ""
        for batch in batches:
            rows = []

            def write(edit, role, text):
                nonlocal position, state
                role = role if edit == KEEP else ROLES[next(r for r in NEXT[state] if r in ROLES)]
                rows.append((conv_id, position, role, text, edit))
                position, state = position + 1, role[:1]

            for own, head, is_turn, _, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not is_turn:
                    conv_id, audit, at, position, state = own, head, 0, 0, ""
                else:
                    if audit[at] != DELETE:
                        write(audit[at], role, text)
                    at += 1
                while at < len(audit) and audit[at] == INSERT:
                    write(INSERT, None, "")
                    at += 1
            yield batch_of(rows, schema)

    return in_order(turns, report.select("conv_id", F.col("audit").alias("head"))).mapInArrow(run, TURNS)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, `role:text` per turn joined by line ends: `conv_id`, `repaired_sha256`.

    Takes the turns as `repair_conversations` returns them, in their partitions and order.
    """
    schema = arrow_schema("conv_id long, repaired_sha256 string")

    def run(batches):
        conv_id, digest = None, None
        for batch in batches:
            done = []
            for own, position, role, text in zip(*(c.to_pylist() for c in batch.columns[:4])):
                if position == 0:
                    if digest:
                        done.append((conv_id, digest.hexdigest()))
                    conv_id, digest = own, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            yield batch_of(done, schema)
        if digest:
            yield batch_of([(conv_id, digest.hexdigest())], schema)

    return repaired.mapInArrow(run, "conv_id long, repaired_sha256 string")
