"""Byte-level BPE token ids from a vocabulary file in the `tokenizers` JSON format."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# How the vocabulary's own pre-tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_symbol() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level BPE vocabularies, inverted."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


# Longer runs exhaust the stack of the fast encoder's split pattern.
LONG_SPACE = re.compile(r"\s{100000}")


class Encoder:
    """Encodes whole texts with the JSON vocabulary of a byte-level BPE tokenizer.

    Merges must be listed in the order of their ids, as such vocabularies do.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        byte_of = _byte_of_symbol()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.vocabulary = vocabulary
        self.thorough: Tokenizer | None = None

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the strings of special tokens become their ids, nothing is added."""
        if not LONG_SPACE.search(text):
            return self.fast.encode(text, allowed_special="all")
        self.thorough = self.thorough or Tokenizer.from_str(self.vocabulary)
        return self.thorough.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of a vocabulary, kept per Python worker."""
    return Encoder(vocabulary)
