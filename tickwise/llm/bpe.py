"""Byte-pair encoding and decoding of whole texts with a public vocabulary, merges picked by a segment tree.

A word's symbols are the leaves of a segment tree; each leaf holds the merge rank
of the pair it starts, and each node the lowest (rank, position) below it. The
root is then the leftmost pair of lowest rank. A merge changes three leaves, so
it costs a logarithmic number of node updates. Words of like length are merged
together, one tree per row of a numpy array; long words use a tree of their own.

``encode`` equals the tokenizers library on the same vocabulary file with
``add_special_tokens=False`` and no truncation or padding; ``decode`` equals its
``decode(ids, skip_special_tokens=False)``. A null text is an empty text and has
no ids; null ids decode to an empty text. All other columns pass through;
columns under the result's name are replaced.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from tickwise.llm.shared import slices, small_batches, worker_state
from tickwise.llm.subwords import ChunkCache, expand, worker_cache

WORD_VOCABULARY = "word_bpe_49k.json"
NONE = np.int64(1) << 62
LONG_WORD = 256
#: Below this character all tables of letters agree.
LATIN_END = "\u0250"


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's text; by default the word vocabulary in the folder named by ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next free one from 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class SegmentTreeMerger:
    """Merges symbol rows until no adjacent pair has a rank."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        """``pairs``: keys ``left id << 20 | right id`` in rank order; ``merged``: the id that each pair becomes."""
        order = np.argsort(pairs)
        self.keys, self.ranks, self.merged = pairs[order], order.astype(np.int64), merged
        self.table = dict(zip(pairs.tolist(), range(len(pairs))))

    def _leaf(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, bits: int) -> np.ndarray:
        """Leaf values of pairs: rank and position in one number, or NONE; an id of -1 is no symbol."""
        key = (left.astype(np.int64) << 20) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, (self.ranks[at] << bits) | position, NONE)

    def rows(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row of ``symbols`` (a power of two wide, -1 after its end); merged-away places become -1."""
        n, width = symbols.shape
        bits = width.bit_length() - 1
        ids = np.concatenate([symbols, np.full((n, 1), -1, symbols.dtype)], axis=1)
        place = np.arange(width + 1)
        after, before = np.tile(np.minimum(place + 1, width), (n, 1)), np.tile(np.where(place, place - 1, width), (n, 1))
        tree = np.full((n, 2 * width), NONE)
        tree[:, width:] = self._leaf(ids[:, :-1], ids[:, 1:], place[:-1], bits)
        for level in range(bits - 1, -1, -1):
            low = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(low[:, ::2], low[:, 1::2])
        live = np.flatnonzero(tree[:, 1] < NONE)
        while len(live):
            root = tree[live, 1]
            left = root & (width - 1)
            right = after[live, left]
            following, previous = after[live, right], before[live, left]
            new = self.merged[root >> bits]
            ids[live, left], ids[live, right] = new, -1
            after[live, left], before[live, following] = following, left
            tree[live, width + right] = NONE
            tree[live, width + left] = self._leaf(new, ids[live, following], left, bits)
            some = previous < width
            tree[live[some], width + previous[some]] = self._leaf(ids[live[some], previous[some]], new[some], previous[some], bits)
            for node in (width + right, width + left, width + np.where(some, previous, left)):
                for _ in range(bits):
                    node = node >> 1
                    tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
            live = live[tree[live, 1] < NONE]
        return ids[:, :-1]

    def word(self, symbols: list[int]) -> list[int]:
        """The same merges on one long word."""
        n = len(symbols)
        width = 1 << (n - 1).bit_length()
        none, table = int(NONE), self.table
        ids, after, before = [*symbols, -1], [*range(1, n + 1), n], [-1, *range(n)]

        def leaf(i: int, j: int) -> int:
            rank = table.get(ids[i] << 20 | ids[j]) if i >= 0 and j < n else None
            return none if rank is None else rank * width + i

        tree = [none] * width + [leaf(i, i + 1) for i in range(n)] + [none] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            rank, left = divmod(tree[1], width)
            right = after[left]
            following, previous = after[right], before[left]
            ids[left], ids[right] = int(self.merged[rank]), -1
            after[left], before[following] = following, left
            for place, value in ((right, none), (left, leaf(left, following)), (previous, leaf(previous, left))):
                if place >= 0:
                    node = width + place
                    tree[node] = value
                    while node > 1:
                        node >>= 1
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [x for x in ids[:-1] if x >= 0]


class WordBpe:
    """A word vocabulary file: how texts fall into words, words into bytes, and bytes merge into ids.

    ``library=True`` leaves the merging of each distinct word to the tokenizers library.
    """

    def __init__(self, text: str, library: bool = False):
        file = json.loads(text)
        model, vocab = file["model"], dict(file["model"]["vocab"])
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        end = model["end_of_word_suffix"]
        split = next(x for x in file["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        alphabet = self.alphabet = byte_alphabet()
        tokenizer = Tokenizer.from_str(text)
        self.normalizer, self.split = tokenizer.normalizer, Split(Regex(split["pattern"]["Regex"]), "removed", invert=True)
        self.model = tokenizer.model if library else None
        self.inner = np.array([vocab[c] for c in alphabet], np.int32)
        self.last = np.array([vocab[c + end] for c in alphabet], np.int32)
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        keys = np.array([vocab[a] << 20 | vocab[b] for a, b in pairs], np.int64)
        self.merger = SegmentTreeMerger(keys, np.array([vocab[a + b] for a, b in pairs], np.int32))
        names = {i: token for token, i in (vocab | self.special).items()}
        self.tokens = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.large_string())

    def _words(self, chunk: str) -> list[str]:
        if chunk.isprintable() and max(chunk, default="") < LATIN_END:
            return self.words.findall((chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk)).lower())
        # Beyond that, the library has its own tables of letters, marks and white space.
        return [word for word, _ in self.split.pre_tokenize_str(self.normalizer.normalize_str(chunk))]

    def chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each chunk between spaces, as ``subwords.ChunkEncoder`` asks."""
        pieces = [
            [x for part in self.specials.split(c) for x in ([part] if part in self.special else self._words(part))] if "<|" in c else self._words(c)
            for c in chunks
        ]
        words = list(dict.fromkeys(w for ws in pieces for w in ws))
        ids, counts = self.encode_words(words)
        code = dict(zip(words, range(len(words))))
        n = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.fromiter((code[w] for ws in pieces for w in ws), np.int64, int(n.sum()))
        starts = np.cumsum(counts) - counts
        ends = np.concatenate([[0], np.cumsum(counts[codes])])
        return ids[expand(starts[codes], counts[codes])], np.diff(ends[np.concatenate([[0], np.cumsum(n)])]).astype(np.int32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words and their numbers."""
        return self._library_words(words) if self.model else self._tree_words(words)

    def _library_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        shown, special, merge = self.alphabet, self.special, self.model.tokenize
        found = [
            [special[w]] if w in special else [x.id for x in merge(w if w.isascii() and w.isprintable() else "".join(shown[b] for b in w.encode("utf-8")))]
            for w in words
        ]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, int(counts.sum())), counts

    def _tree_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of like length are merged side by side."""
        raw = [w.encode("utf-8") for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        fixed = np.fromiter((w in self.special for w in words), bool, len(words))
        flat, starts = np.frombuffer(b"".join(raw), np.uint8), np.cumsum(sizes) - sizes
        counts, found = np.zeros(len(words), np.int64), []
        for i in np.flatnonzero(fixed).tolist():
            found.append((np.array([i]), np.array([self.special[words[i]]], np.int32)))
            counts[i] = 1
        for i in np.flatnonzero(~fixed & (sizes > LONG_WORD)).tolist():
            symbols = [*self.inner[flat[starts[i] : starts[i] + sizes[i] - 1]].tolist(), int(self.last[raw[i][-1]])]
            ids = np.array(self.merger.word(symbols), np.int32)
            found.append((np.full(len(ids), i), ids))
            counts[i] = len(ids)
        width, least = 4, 0
        while width <= LONG_WORD:
            group = np.flatnonzero(~fixed & (sizes > least) & (sizes <= width))
            for part in np.array_split(group, max(1, len(group) * width // 400_000 + 1)):
                if len(part):
                    inside = np.arange(width) < sizes[part, None]
                    at = np.minimum(starts[part, None] + np.arange(width), len(flat) - 1)
                    symbols = np.where(inside, self.inner[flat[at]], -1)
                    end = sizes[part] - 1
                    symbols[np.arange(len(part)), end] = self.last[flat[starts[part] + end]]
                    ids = self.merger.rows(symbols)
                    row, col = np.nonzero(ids >= 0)
                    found.append((part[row], ids[row, col]))
                    counts[part] = np.bincount(row, minlength=len(part))
            width, least = 2 * width, width
        owner = np.concatenate([x for x, _ in found]) if found else np.empty(0, np.int64)
        ids = np.concatenate([x for _, x in found]) if found else np.empty(0, np.int32)
        return ids[np.argsort(owner, kind="stable")], counts


def _model(text: str, library: bool = False) -> WordBpe:
    """This worker's tables of a vocabulary."""
    held = worker_state("subwords")
    if (hash(text), library) not in held:
        held[hash(text), library] = WordBpe(text, library)
    return held[hash(text), library]


def word_cache(text: str, library: bool = False) -> ChunkCache:
    """This worker's cache of encoded chunks for a vocabulary."""
    return worker_cache(f"{hash(text)}-{library}", lambda: _model(text, library).chunks, 4_000_000 if library else 1_500_000)


def encode(df: DataFrame, vocabulary: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``df`` with the ids of each whole text as an array column; ``vocabulary`` is the file's text."""

    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = word_cache(vocabulary)
        for batch in batches:
            for texts in slices(batch):
                found, counts = cache.texts(texts)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(found))

    return small_batches(df).withColumn(into, arrow_udf(ids, "array<int>")(F.col(text)))


def decode(df: DataFrame, vocabulary: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``df`` with the text of each id list: its tokens as the vocabulary writes them, with single spaces between."""

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _model(vocabulary).tokens
        for batch in batches:
            for lists in slices(batch):
                values = tokens.take(lists.flatten())
                counts = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), values), pa.scalar(" ", values.type)).cast(pa.string())

    return small_batches(df).withColumn(into, arrow_udf(texts, "string")(F.col(ids)))
