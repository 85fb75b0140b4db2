"""Subword ids of whole texts, encoding each distinct chunk between spaces once per worker.

The public vocabularies used here never join characters across white space, so
a text's ids are the ids of its space-separated chunks in order. A bounded cache
in each Python worker keeps the ids of chunks seen before, across batches and
tasks; what it holds changes only the time taken, never the ids.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwise.llm.shared import worker_state

#: Encodes distinct chunks: returns all ids in one array and the number of ids of each chunk.
ChunkEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + counts[i] - 1`` for every i, one after another."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)


#: What separates words: the six ASCII white-space characters.
WHITE_SPACE = b"\t\n\v\f\r "


def words_of(texts: pa.Array, separators: bytes = WHITE_SPACE) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, A-Z lower-cased, as a dictionary array, and the number of words up to each text's end, from 0.

    ``separators`` are ASCII characters, so every character outside ASCII is part of a word.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    table = bytes(32 if b in separators else b + 32 if 65 <= b <= 90 else b for b in range(256))
    offsets = texts.buffers()[1].slice(texts.offset * 8, (len(texts) + 1) * 8)
    bounds = np.frombuffer(offsets, np.int64)
    data = (texts.buffers()[2] or b"")[bounds[0] : bounds[-1]] if len(bounds) else b""
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(np.ascontiguousarray(bounds - bounds[0])), pa.py_buffer(bytes(data).translate(table))])
    lists = pc.split_pattern(plain, " ")
    tokens = lists.flatten()
    real = pc.greater(pc.binary_length(tokens), 0)
    ends = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    return tokens.filter(real).dictionary_encode(), ends


class ChunkCache:
    """Ids of chunks already encoded by this worker; it is emptied when ``limit`` characters are held."""

    def __init__(self, encode: ChunkEncoder, limit: int = 4_000_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.starts, self.counts = np.empty(1 << 16, np.int32), np.empty(1 << 14, np.int64), np.empty(1 << 14, np.int32)
        self.used = self.chars = 0

    @staticmethod
    def _room(array: np.ndarray, size: int) -> np.ndarray:
        return array if size <= len(array) else np.concatenate([array, np.empty(max(size - len(array), len(array)), array.dtype)])

    def _add(self, chunks: list[str]) -> None:
        ids, counts = self.encode(chunks)
        first, n = len(self.codes), len(chunks)
        self.ids = self._room(self.ids, self.used + len(ids))
        self.starts, self.counts = self._room(self.starts, first + n), self._room(self.counts, first + n)
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts[first : first + n] = self.used + np.cumsum(counts) - counts
        self.counts[first : first + n] = counts
        self.codes.update(zip(chunks, range(first, first + n)))
        self.used += len(ids)
        self.chars += sum(map(len, chunks))

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and each text's number of ids (a null text has none)."""
        if self.chars > self.limit:
            self._clear()
        plain = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " ")
        lists = pc.split_pattern(plain, " ")
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self.codes.get
        codes = np.fromiter((known(x, -1) for x in distinct), np.int64, len(distinct))
        new = np.flatnonzero(codes < 0)
        if len(new):
            codes[new] = np.arange(len(self.codes), len(self.codes) + len(new))
            self._add([distinct[i] for i in new.tolist()])
        codes = codes[coded.indices.to_numpy()]
        counts = self.counts[codes].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(counts)])
        bounds = ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        return self.ids[expand(self.starts[codes], counts)], np.diff(bounds)


def worker_cache(name: str, make: Callable[[], ChunkEncoder], limit: int) -> ChunkCache:
    """This worker's cache under ``name``, made at its first use."""
    held = worker_state("subwords")
    if name not in held:
        held[name] = ChunkCache(make(), limit)
    return held[name]
