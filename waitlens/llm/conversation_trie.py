"""The trie of all beginnings that conversations share, from adaptive radix trees.

A turn is a fixed-width id, big-endian: the size of its text and a digest of role
and text. A conversation is the byte string of its turns' ids. Equal conversations
are merged, the distinct strings are sorted into ranges, and each task grows an
adaptive radix tree over its range. The tree branches at any byte, but only depths
where whole turns end are nodes of the trie.

A node that is a beginning of neither the first nor the last string of a range has
all its conversations in that range. Of the others, at most two lines per range
from the root to a leaf, every task returns its part, and the parts are put together
once at the end.
"""

from __future__ import annotations

import hashlib
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.storage import write_table

SIZE_BYTES, DIGEST_BYTES = 4, 16
WIDTH = SIZE_BYTES + DIGEST_BYTES
RANGE_BYTES = 8 * 2**20
NO_ENDS = hashlib.sha256().hexdigest()

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
PARTS = NODES + ", size long, node binary, parent binary"


class Children:
    """A tree node's children by their first byte, in a layout that grows with their number.

    Up to 16 lie beside a list of their bytes, up to 48 behind an index of all 256
    bytes, and more in a slot per byte.
    """

    __slots__ = ("index", "slots")

    def __init__(self):
        self.index: bytearray | None = bytearray()
        self.slots: list[Node | None] = []

    def __iter__(self):
        return (child for child in self.slots if child is not None)

    def get(self, byte: int) -> Node | None:
        if self.index is None:
            return self.slots[byte]
        at = self.index.find(byte) if len(self.index) <= 16 else self.index[byte] - 1
        return self.slots[at] if at >= 0 else None

    def add(self, byte: int, child: Node) -> None:
        if self.index is not None and len(self.slots) == 48:
            by_byte = [self.slots[at - 1] if at else None for at in self.index]
            self.index, self.slots = None, by_byte
        elif self.index is not None and len(self.index) == 16:
            index = bytearray(256)
            for at, used in enumerate(self.index, 1):
                index[used] = at
            self.index = index
        if self.index is None:
            self.slots[byte] = child
            return
        self.slots.append(child)
        if len(self.index) < 16:
            self.index.append(byte)
        else:
            self.index[byte] = len(self.slots)


class Node:
    """A run of bytes that all keys below share, the entry of the key that ends with it, and what follows."""

    __slots__ = ("path", "entry", "children")

    def __init__(self, path: bytes, entry: tuple | None = None, children: Children | None = None):
        self.path = path
        self.entry = entry
        self.children = children or Children()


def insert(root: Node, key: bytes, entry: tuple) -> None:
    node, at = root, 0
    while True:
        here = key[at : at + len(node.path)]
        if here != node.path:
            shared = len(commonprefix([here, node.path]))
            lower = Node(node.path[shared:], node.entry, node.children)
            node.path, node.entry, node.children = node.path[:shared], None, Children()
            node.children.add(lower.path[0], lower)
        at += len(node.path)
        if at == len(key):
            node.entry = entry
            return
        child = node.children.get(key[at])
        if child is None:
            node.children.add(key[at], Node(key[at:], entry))
            return
        node = child


def node_id(beginning: bytes) -> bytes:
    return xxhash.xxh3_128_digest(beginning)


def trie_nodes(root: Node, first: bytes, last: bytes) -> list[list]:
    """The trie nodes of one range's tree, as in PARTS.

    Nodes on the way to the `first` or `last` key have an id and hold what lies
    below them within the range, other such nodes left out; their children name them.
    """
    order = [(root, -1, 0)]
    for at, (node, start, _) in enumerate(order):  # grows while it is read
        end = max(start, 0) + len(node.path)
        order.extend((child, end, at) for child in node.children)
    rows: list[list] = []
    # Per tree node: conversations, smallest id, any key, trie nodes without a parent yet, leaves, saved tokens.
    below = [[0, None, b"", [], 0, 0] for _ in order]
    for at in range(len(order) - 1, -1, -1):
        node, start, parent = order[at]
        n, least, key, orphans, leaves, saved = below[at]
        end = max(start, 0) + len(node.path)
        if node.entry:
            n, least, key = n + node.entry[1], node.entry[2] if least is None else min(least, node.entry[2]), node.entry[0]
        for place in range(end - end % WIDTH, start, -WIDTH):
            beginning = key[:place]
            size = int.from_bytes(key[place - WIDTH : place - DIGEST_BYTES]) if place else 0
            ends = node.entry[3] if node.entry and place == end else NO_ENDS
            row = [least, place // WIDTH, None, n, len(orphans), leaves, saved, ends, size, None, None]
            if first.startswith(beginning) or last.startswith(beginning):
                row[9], row[10] = node_id(beginning), node_id(key[: place - WIDTH]) if place else None
                for k in orphans:
                    rows[k][10] = row[9]
                orphans, leaves, saved = [], 0, 0
            else:
                leaves, saved = leaves or 1, saved + (n - 1) * size
                row[5], row[6] = leaves, saved
                for k in orphans:
                    rows[k][2] = least
                orphans = [len(rows)]
            rows.append(row)
        if at:
            up = below[parent]
            up[0], up[1], up[2] = up[0] + n, least if up[1] is None else min(up[1], least), key
            up[3] += orphans
            up[4], up[5] = up[4] + leaves, up[5] + saved
    return rows


def put_together(parts: list[tuple]) -> list[list]:
    """Whole nodes, as in PARTS, from the parts that the ranges hold of them."""
    nodes: dict[bytes, list] = {}
    for part in parts:
        own = nodes.setdefault(part[9], [*part[:3], 0, 0, 0, 0, NO_ENDS, *part[8:]])
        own[0] = min(own[0], part[0])
        for k in (3, 4, 5, 6):
            own[k] += part[k]
        if part[7] != NO_ENDS:
            own[7] = part[7]
    for own in sorted(nodes.values(), key=lambda r: -r[1]):
        own[5], own[6] = own[5] or 1, own[6] + (own[3] - 1) * own[8]
        if own[10] is not None:
            parent = nodes[own[10]]
            own[2] = parent[0]
            parent[4], parent[5], parent[6] = parent[4] + 1, parent[5] + own[5], parent[6] + own[6]
    return list(nodes.values())


def to_batch(rows: list, names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def conversation_keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """`conv_id` and `key`, its turns' ids on end."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
    turn_id = F.concat(F.lpad(F.hex(F.octet_length(text)), 2 * SIZE_BYTES, "0"), F.substring(digest, 1, 2 * DIGEST_BYTES))
    place = F.struct(F.isnotnull("turn").alias("numbered"), F.col("turn").cast("long").alias("turn"), role.alias("role"), turn_id.alias("id"))
    rows = turns.select(F.col("conv_id").cast("long"), place.alias("place"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    ids = F.transform(F.array_sort(F.collect_list("place")), lambda p: p["id"])
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("key"))


def merge_equal(keys: DataFrame) -> DataFrame:
    """Distinct keys with the number of their conversations, the smallest id and the SHA-256 of all ids in order."""
    names, types = ["key", "n", "least", "ends"], [pa.binary(), pa.int64(), pa.int64(), pa.string()]

    def run(batches):
        key, n, least, digest = None, 0, None, None
        for batch in batches:
            done = []
            for own, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != key:
                    if n:
                        done.append((key, n, least, digest.hexdigest()))
                    key, n, least, digest = own, 0, conv_id, hashlib.sha256()
                digest.update(f",{conv_id}".encode() if n else str(conv_id).encode())
                n += 1
            yield to_batch(done, names, types)
        if n:
            yield to_batch([(key, n, least, digest.hexdigest())], names, types)

    ordered = keys.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    return ordered.mapInArrow(run, "key binary, n long, least long, ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per distinct beginning of the conversations in `turns` (`conv_id`, `turn`, `role`, `text`).

    A node is named by `conv_id`, the smallest of the conversations that begin so,
    and `depth`, its number of turns; the root has none. `parent_conv_id` names the
    parent, `n_convs` counts the conversations, `n_children` the children and `n_leaves`
    the nodes without any at or below it. `saved_tokens` adds up, over the same nodes, the
    UTF-8 bytes of the last text for every conversation but one, which storing it once saves.
    `ends_sha256` is of the comma-joined ids of the conversations that end there.

    `conversations` may name further `conv_id`s, which may have no turns and so end at the
    root. Turns are taken by number, missing numbers first, those of one number by role and
    then digest. A missing role or text is empty; turns without `conv_id` are left out;
    repeated turns count as often as they occur; other columns are ignored. An empty table gives no rows.
    """
    merged = write_table(merge_equal(conversation_keys(turns, conversations)), "conversation-keys")
    ranges = (merged.agg(F.sum(F.octet_length("key"))).first()[0] or 0) // RANGE_BYTES + 1
    names = [f.split()[0] for f in PARTS.split(", ")]
    types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]] for f in PARTS.split(", ")]

    def grow(batches):
        root, first, last = Node(b""), None, None
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for entry in zip(keys, *(c.to_pylist() for c in batch.columns[1:])):
                insert(root, entry[0], entry)
            if keys:
                first = min(keys) if first is None else min(first, *keys)
                last = max(keys) if last is None else max(last, *keys)
        rows = trie_nodes(root, first, last) if first is not None else []
        for at in range(0, len(rows), 10_000):
            yield to_batch(rows[at : at + 10_000], names, types)

    def join_parts(batches):
        yield to_batch(put_together([r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))]), names, types)

    parts = write_table(merged.repartitionByRange(int(ranges), "key").mapInArrow(grow, PARTS), "trie-nodes")
    whole = write_table(parts.where("node is not null").coalesce(1).mapInArrow(join_parts, PARTS), "trie-boundaries")
    above = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    rest = parts.where("node is null").join(F.broadcast(above), "parent", "left")  # two conversations per range
    rest = rest.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return rest.select(*COLUMNS).union(whole.select(*COLUMNS))
