"""Minimal perfect hashing of a fixed set of words: every word has its own slot, and no slot is left empty.

Words are dealt to the places of a first table; those alone in their place keep it, the
others go on to a smaller table under another hash, and so on. A word's slot is the
number of taken places before its own. Any other word also lands somewhere, so each
slot's word is stored and compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def hashes(words: np.ndarray, level: int) -> np.ndarray:
    """64-bit hashes of an object array of texts, independent between levels."""
    return pd.util.hash_array(words, hash_key=f"{level:016d}", categorize=False)


class PerfectHash:
    """Slots of a set of words; pickles as its tables of places and its words."""

    def __init__(self, sizes: list[int], taken: bytes, words: pa.Array):
        """``sizes``: places of each table; ``taken``: one packed bit for each place; ``words``: by slot."""
        self.sizes, self.words = sizes, words
        self.taken = np.unpackbits(np.frombuffer(taken, np.uint8), count=sum(sizes)).astype(bool)
        self.slot = np.cumsum(self.taken) - 1

    @staticmethod
    def tables(words: np.ndarray) -> tuple[list[int], bytes, np.ndarray]:
        """The arguments of a ``PerfectHash`` of distinct words."""
        sizes, taken, ordered = [], [], []
        while len(words):
            size = max(2 * len(words), 8)
            place = (hashes(words, len(sizes)) % size).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            own = alone[place]
            ordered.append(words[own][np.argsort(place[own])])
            sizes.append(size)
            taken.append(alone)
            words = words[~own]
        flat = np.concatenate(taken) if taken else np.zeros(0, bool)
        return sizes, np.packbits(flat).tobytes(), np.concatenate(ordered) if ordered else words

    def find(self, words: np.ndarray) -> np.ndarray:
        """The slot of each word; -1 for words outside the set."""
        out, rest, start = np.full(len(words), -1), np.arange(len(words)), 0
        for level, size in enumerate(self.sizes):
            if not len(rest):
                break
            place = start + (hashes(words[rest], level) % size).astype(np.int64)
            hit = self.taken[place]
            out[rest[hit]] = self.slot[place[hit]]
            rest, start = rest[~hit], start + size
        found = np.flatnonzero(out >= 0)
        same = pc.equal(self.words.take(pa.array(out[found])), pa.array(words[found], self.words.type))
        out[found[~same.to_numpy(zero_copy_only=False)]] = -1
        return out
