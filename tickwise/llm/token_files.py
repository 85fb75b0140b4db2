"""Token files: ids of whole texts in ascending document order, Huffman coded.

A token folder holds two Parquet tables. ``codes`` gives each used id its code
length; the codes are canonical, so the lengths say everything. ``data`` has one
row per document, in files whose names and rows follow the document order:

=============  =====================================================================
``shard``      number of the file group; all ids of a shard come before the next one's
``doc_id``     the document's key
``first``      ids of the shard before this document
``n_tokens``   ids of the document, the end id included
``payload``    its codes, most significant bit first, padded to a whole byte
``checkpoints``  bit offset of every ``BLOCK``-th id, so each block decodes alone
=============  =====================================================================

Codes come from the counts of all ids and are at most ``MAX_BITS`` long, so one
look in a table of that many bits decodes an id. Blocks decode side by side.

A null text holds the end id alone. A null document key sorts first; rows that
share a key stay separate documents, ordered by length and content. An empty
table gives an empty folder that reads back as no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.bpe import word_cache
from tickwise.llm.shared import slices, small_batches, written

MAX_BITS = 18
BLOCK = 256


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for positive ``counts``, by merging packages of pairs."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} ids don't fit codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    level, marks = leaves, [np.ones(n, bool)]
    for _ in range(limit - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        level = both[rank]
        marks.append(rank < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(marks):
        own = int(is_leaf[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    result = np.empty(n, np.int64)
    result[order] = lengths
    return result


class Codes:
    """Canonical codes of ids, given their lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.bits = int(lengths[-1]) if len(ids) else 1
        span = 1 << (self.bits - lengths)
        first = np.cumsum(span) - span
        self.length = np.zeros(int(ids.max()) + 1 if len(ids) else 1, np.int64)
        self.code = np.zeros(len(self.length), np.uint64)
        self.length[ids], self.code[ids] = lengths, first >> (self.bits - lengths)
        self.table = np.zeros(1 << self.bits, np.int64)
        self.table[: int(span.sum())] = np.repeat(ids << 6 | lengths, span)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Payloads of consecutive documents in one string, their sizes in bytes, and each id's bit offset in its own payload."""
        length = self.length[ids]
        ends = np.concatenate([[0], np.cumsum(length)])
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
        sizes = (np.diff(bounds) + 7) >> 3
        offset = ends[:-1] - np.repeat(bounds[:-1], counts)
        at = offset + np.repeat((np.cumsum(sizes) - sizes) * 8, counts)
        words = np.zeros(int(sizes.sum()) // 8 + 2, np.uint64)
        word, shift, code = at >> 6, 64 - (at & 63) - length, self.code[ids]
        over = shift < 0
        part = np.where(over, code >> np.where(over, -shift, 0).astype(np.uint64), code << np.where(over, 0, shift).astype(np.uint64))
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        if len(starts):
            words[word[starts]] = np.bitwise_or.reduceat(part, starts)
        words[word[over] + 1] |= code[over] << (64 + shift[over]).astype(np.uint64)
        return words.astype(">u8").tobytes()[: int(sizes.sum())], sizes, offset

    def decode(self, payload: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of blocks that begin at bit ``starts`` and hold ``counts`` ids, all blocks one step at a time."""
        raw = np.concatenate([payload, np.zeros(4, np.uint8)]).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        out = np.empty(int(counts.sum()), np.uint32)
        order = np.argsort(-counts, kind="stable")
        at, target = starts[order].astype(np.int64), (np.cumsum(counts) - counts)[order]
        live = np.searchsorted(-counts[order], -np.arange(int(counts.max(initial=0))), side="left")
        for step, n in enumerate(live.tolist()):
            at, mask = at[:n], (1 << self.bits) - 1
            found = self.table[(window[at >> 3] >> (32 - self.bits - (at & 7))) & mask]
            out[target[:n] + step] = found >> 6
            at = at + (found & 63)
        return out


def _binary(data: bytes, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and each value's size."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], np.diff(offsets)


def parts(batches: Iterator[pa.RecordBatch], column: str | int, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batches in pieces that hold about ``most`` bytes of one column."""
    for batch in batches:
        done = 0
        for piece in slices(batch.column(column), most):
            yield batch.slice(done, len(piece))
            done += len(piece)


def tokenized(df: DataFrame, vocabulary: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids as little-endian 32-bit integers) of each whole text, with the end id appended."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(vocabulary, library=True)
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                ids, counts = cache.texts(texts)
                out = np.insert(ids.astype("<u4"), np.cumsum(counts), end_id)
                yield pa.record_batch([batch.column(0).slice(done, len(texts)), _binary(out.tobytes(), (counts + 1) * 4)], ["doc_id", "ids"])
                done += len(texts)

    return small_batches(df).select(F.col(doc_id).cast("long"), text).mapInArrow(run, "doc_id long, ids binary")


def _id_counts(tokens: DataFrame) -> list:
    """Rows (id, count) over all documents; as many as the vocabulary has ids at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            counts = np.bincount(_flat(batch.column(0))[0].view("<u4"))
            small, large = sorted((total, counts), key=len)
            total = large.copy()
            total[: len(small)] += small
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["token_id", "n"])

    return tokens.select("ids").mapInArrow(run, "token_id long, n long").groupBy("token_id").agg(F.sum("n").alias("n")).collect()


def write_token_files(df: DataFrame, path: str, vocabulary: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text of ``df`` with the tokenizers library and write a token folder at ``path``."""
    spark = df.sparkSession
    tokens = written(tokenized(df, vocabulary, end_id, doc_id, text), "token-ids")
    counts = _id_counts(tokens)
    used = np.array([r.token_id for r in counts], np.int64)
    lengths = code_lengths(np.array([r.n for r in counts], np.int64))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = tokens.agg(F.percentile_approx("doc_id", [i / shards for i in range(1, shards)] or [0.5], 10_000)).first()[0] or []
    bounds = np.unique(np.array(cuts, np.int64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes(used, lengths)
        for batch in parts(batches, 1):
            flat, sizes = _flat(batch.column(1))
            n = sizes // 4
            payload, bytes_of, offset = codes.encode(flat.view("<u4").astype(np.int64), n)
            blocks, first = (n + BLOCK - 1) // BLOCK, np.cumsum(n) - n
            owner = np.repeat(np.arange(len(n)), blocks)
            block = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            marks = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(blocks)]).astype(np.int32)), pa.array(offset[first[owner] + block * BLOCK].astype(np.int64)))
            ids = batch.column(0)
            shard = np.searchsorted(bounds, ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False), side="left")
            yield pa.record_batch([pa.array(shard.astype(np.int32)), ids, pa.array(n.astype(np.int64)), _binary(payload, bytes_of), marks], ["shard", "doc_id", "n_tokens", "payload", "checkpoints"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            n = batch.column("n_tokens").to_numpy()
            ends = before + np.cumsum(n)
            yield batch.append_column("first", pa.array(ends - n))
            before = int(ends[-1]) if len(n) else before

    columns = "shard int, doc_id long, n_tokens long, payload binary, checkpoints array<long>"
    (
        tokens.mapInArrow(encode, columns)
        .repartitionById(len(bounds) + 1, F.col("shard"))
        .sortWithinPartitions("doc_id", "n_tokens", "payload")
        .mapInArrow(number, columns + ", first long")
        .write.option("compression", "none").parquet(f"{path}/data")
    )
    rows = list(zip(used.tolist(), lengths.tolist()))
    spark.createDataFrame(rows, "token_id long, length long").coalesce(1).write.parquet(f"{path}/codes")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a token folder: ``start`` counts the ids of all documents before,
    ``ids`` holds the document's ids as little-endian 32-bit integers."""
    codes = spark.read.parquet(f"{path}/codes").collect()  # one row per id in use
    used, lengths = np.array([r.token_id for r in codes], np.int64), np.array([r.length for r in codes], np.int64)
    data = small_batches(spark.read.parquet(f"{path}/data"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Codes(used, lengths)
        for batch in parts(batches, "payload", 1_500_000):
            payload, sizes = _flat(batch.column("payload"))
            n, marks = batch.column("n_tokens").to_numpy(), batch.column("checkpoints")
            blocks = marks.value_lengths().to_numpy()
            starts = marks.flatten().to_numpy() + np.repeat((np.cumsum(sizes, dtype=np.int64) - sizes) * 8, blocks)
            counts = np.full(len(starts), BLOCK)
            counts[np.cumsum(blocks) - 1] = n - (blocks - 1) * BLOCK
            ids = table.decode(payload, starts, counts)
            yield pa.record_batch([batch.column("shard"), batch.column("doc_id"), batch.column("first"), batch.column("n_tokens"), _binary(ids.astype("<u4").tobytes(), n * 4)], ["shard", "doc_id", "first", "n_tokens", "ids"])

    # One row per shard: file groups, not documents.
    sums = data.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = sums.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    rows = data.mapInArrow(decode, "shard int, doc_id long, first long, n_tokens long, ids binary")
    return rows.join(F.broadcast(before), "shard").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")
