"""Find benchmark items in documents, with a few characters changed, added or left out.

An item with an error budget of k edits is split into k + 1 pieces. Wherever it
occurs within the budget, at least one piece stands there unchanged. All pieces
are searched at once, and each hit is verified by Myers' bit-parallel edit
distance over the text around it. Short items must begin and end with a word.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")

# Letters of scripts that set no spaces between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\U0003ffff]")


def normalized(text: str | None) -> str:
    """The text's UTF-8 bytes as one character each, with A-Z in lower case and any ASCII white space as a space."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWER).decode("latin-1")


def closest_end(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of `pattern` to any part of `text`, and the first place where such a part ends."""
    m = len(pattern)
    ones, top = (1 << m) - 1, 1 << (m - 1)
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    up, down, score, best = ones, 0, m, (m, 0)
    for j, c in enumerate(text, 1):
        eq = masks.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        more, less = down | ~(diagonal | up) & ones, up & diagonal
        if more & top:
            score += 1
        elif less & top:
            score -= 1
            if score < best[0]:
                best = (score, j)
        more, less = more << 1 & ones, less << 1 & ones
        up, down = less | ~(diagonal | more) & ones, more & diagonal
    return best


def inside_word(text: str, at: int) -> bool:
    """Whether a word of the normalized `text` runs on across the place `at`."""
    left = text[max(0, at - 4) : at].encode("latin-1").decode("utf-8", "ignore")[-1:]
    right = text[at : at + 4].encode("latin-1").decode("utf-8", "ignore")[:1]
    return left.isalnum() and right.isalnum() and not UNSPACED.match(left) and not UNSPACED.match(right)


def whole_words(text: str, start: int, end: int) -> bool:
    return not inside_word(text, start) and not inside_word(text, end)


class Matcher:
    """Searches texts for benchmark items within an error budget; items under `min_chars` must stand as whole words."""

    def __init__(self, items: list[tuple[int, str]], error_share: float, min_chars: int):
        self.min_chars = min_chars
        texts = [(item_id, text if len(text) >= min_chars else text.strip(" ")) for item_id, text in items if text.strip(" ")]
        self.items = [(item_id, text, int(error_share * len(text))) for item_id, text in texts]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((number, a))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def search(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, distance, start, end) of each item's closest occurrence within its budget."""
        aligned: dict[int, set[int]] = {}
        for end, (length, places) in self.pieces.iter(text):
            for number, offset in places:
                aligned.setdefault(number, set()).add(end + 1 - length - offset)
        found = []
        for number, starts in aligned.items():
            item_id, item, budget = self.items[number]
            if len(item) < self.min_chars:
                whole = [a for a in starts if a >= 0 and text.startswith(item, a) and whole_words(text, a, a + len(item))]
                if whole:
                    found.append((item_id, 0, min(whole), min(whole) + len(item)))
                    continue
            best, high = (budget + 1, 0, 0), -1
            ordered = sorted(starts)
            for k, start in enumerate(ordered):
                low = start if high < 0 else low
                high = start
                if k + 1 < len(ordered) and ordered[k + 1] - start <= 2 * budget:
                    continue  # one window for places that overlap
                at = max(0, low - budget)
                distance, end = closest_end(item, text[at : high + len(item) + budget])
                if distance < best[0]:
                    _, back = closest_end(item[::-1], text[max(0, at + end - len(item) - distance) : at + end][::-1])
                    if len(item) >= self.min_chars or whole_words(text, at + end - back, at + end):
                        best = (distance, at + end - back, at + end)
                high = -1
            if best[0] <= budget:
                found.append((item_id, *best))
        return found


def item_blocks(benchmark: DataFrame, block_items: int):
    """The items of `benchmark` as broadcast lists of about `block_items`; missing and blank ones are left out."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text <> ''")
    blocks = items.count() // block_items + 1
    for block in range(blocks):
        if own := items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect():
            yield benchmark.sparkSession.sparkContext.broadcast([(r.item_id, normalized(r.text)) for r in own])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_share: float = 0.08, min_chars: int = 30, block_items: int = 20_000) -> DataFrame:
    """Documents (`doc_id`, `text`) that hold an item of `benchmark` (`item_id`, `text`).

    Returns a row per document and item: `doc_id`, `item_id`, `distance` (edits,
    in UTF-8 bytes), and `start` and `length` of the closest passage in bytes of
    the text. `error_share` of an item's length may differ. Items under
    `min_chars` bytes are found only as whole words. Missing and
    blank items are left out; missing and empty texts hold no item. Repeated rows of either
    table match each for itself; other columns are ignored.

    Items are shipped to the tasks in blocks of about `block_items`, with a pass
    over the documents for each.
    """
    schema = "doc_id long, item_id long, distance long, start long, length long"
    found = docs.sparkSession.createDataFrame([], schema)
    for shared in item_blocks(benchmark, block_items):

        def run(batches, shared=shared):
            matcher = Matcher(shared.value, error_share, min_chars)
            for batch in batches:
                rows = [(d.as_py(), i, e, a, b - a) for d, t in zip(batch.column(0), batch.column(1)) for i, e, a, b in matcher.search(normalized(t.as_py()))]
                columns = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "distance", "start", "length"])

        found = found.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema))
    return found


def without_matches(docs: DataFrame, benchmark: DataFrame, error_share: float = 0.08, min_chars: int = 30, block_items: int = 20_000) -> DataFrame:
    """The rows of `docs`, unchanged, whose `text` holds no item of `benchmark`, as `benchmark_matches` finds them."""
    place, schema = docs.columns.index("text"), docs.schema
    for shared in item_blocks(benchmark, block_items):

        def run(batches, shared=shared):
            matcher = Matcher(shared.value, error_share, min_chars)
            for batch in batches:
                yield batch.filter(pa.array([not matcher.search(normalized(t.as_py())) for t in batch.column(place)], pa.bool_()))

        docs = docs.mapInArrow(run, schema)
    return docs
