"""Lines that several documents share, kept only in the first of them.

**Filters.** Two Bloom filters tell which lines may repeat: the bits that one line has
set, and the bits that a second one has set again. Tasks fill them for their own
documents and send the set bits; filters are merged slice by slice. A line whose bits
are all in the second filter may be in two documents, and every line that is in two is
found there. Hashes are dealt to as many filter pairs as keep each at ``FILTER_KEYS``
lines, one after another, so what is broadcast at once never exceeds a byte for each
of them (16 MB) and the share of false alarms stays the same at every size.

**Confirmation.** Only those lines are shuffled, as 128-bit digests with their document's
key. The smallest key that holds a line keeps it. Lines found in more than a thousandth
of all such rows are at most a thousand; they are joined by broadcast, all others by shuffle.

Lines are compared without ASCII white space at both ends and with A-Z in lower case; those of
fewer than ``LEAST`` characters always stay. A null or empty text is one empty line. Rows with the
same key are one document. Rows without a key lose every line that a document with
a key holds, and share lines among themselves freely. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickwise.llm.shared import slices, small_batches, written
from tickwise.session import new_run_folder

LEAST = 10
FILTER_KEYS = 1 << 24
BITS_PER_KEY = 8
PLACES = 3
#: Bits of a filter that are merged together: 128 KB.
SLICE = 1 << 20
#: Lines that a task holds before it sends their bits.
HELD = 1 << 20
SPACE = b"\t\n\v\f\r "


def line_digest(line: bytes) -> bytes | None:
    """What two equal lines have in common; None for a line that is too short to count."""
    key = line.strip(SPACE)
    if len(key) < LEAST or len(key) < 4 * LEAST and len(key.decode()) < LEAST:
        return None
    return blake2b(key.lower(), digest_size=16).digest()


def _keys() -> list[Column]:
    """A document's key without nulls: rows without one are told apart by their text."""
    return [F.coalesce("doc_id", F.lit(0)).alias("id"), F.when(F.col("doc_id").isNull(), F.xxhash64("text").bitwiseOR(1)).otherwise(0).alias("tie")]


def _digests(docs: DataFrame, filters: int) -> DataFrame:
    """(id, tie, filter, digests): the distinct lines of each document, by the filter pair that they belong to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ties = batch.column("id"), batch.column("tie")
            owner, number, digests = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                found = {line_digest(x) for x in (text or b"").split(b"\n")} - {None}
                for f in range(filters):
                    # The last bytes choose the filter, the first ones the bits in it.
                    mine = found if filters == 1 else [x for x in found if int.from_bytes(x[8:], "little") % filters == f]
                    if mine:
                        owner.append(row)
                        number.append(f)
                        digests.append(b"".join(mine))
            at = pa.array(owner, pa.int64())
            yield pa.record_batch([ids.take(at), ties.take(at), pa.array(number, pa.int32()), pa.array(digests, pa.binary())], ["id", "tie", "filter", "digests"])

    return small_batches(docs).select(*_keys(), "text").mapInArrow(run, "id long, tie long, filter int, digests binary")


def places(digests: np.ndarray, bits: int) -> np.ndarray:
    """The ``PLACES`` bits of each digest (rows of two 64-bit numbers) in a filter of ``bits``, a power of two."""
    low, high = digests[:, 0] & 0xFFFFFFFF, digests[:, 0] >> 32 | 1
    return np.stack([(low + j * high) % bits for j in range(PLACES)], axis=1).astype(np.int64)


def _set_bits(parts: list[bytes], bits: int) -> Iterator[pa.RecordBatch]:
    """(slice, once, again): bits set by the lines of some documents, and those set more than once, as places in their slice."""
    digests, documents = np.unique(np.frombuffer(b"".join(parts), "<u8").reshape(-1, 2), axis=0, return_counts=True)
    found = places(digests, bits)
    every, times = np.unique(np.concatenate([found.ravel(), found[documents > 1].ravel()]), return_counts=True)
    cuts = np.searchsorted(every, np.arange(0, bits + 1, min(SLICE, bits)))
    for number, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        if b > a:
            place = (every[a:b] % SLICE).astype("<u4")
            yield pa.record_batch([pa.array([number], pa.int32()), pa.array([place.tobytes()]), pa.array([place[times[a:b] > 1].tobytes()])], ["slice", "once", "again"])


def second_filter(lines: DataFrame, bits: int) -> np.ndarray:
    """The filter of bits that at least two lines have set, packed, for the lines of ``lines`` (column ``digests``)."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.column(0).to_pylist():
                held.append(row)
                size += len(row) // 16
                if size >= HELD:
                    yield from _set_bits(held, bits)
                    held, size = [], 0
        if held:
            yield from _set_bits(held, bits)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, list[np.ndarray]] = {}

        def packed(places: bytes) -> np.ndarray:
            plane = np.zeros(SLICE, bool)
            plane[np.frombuffer(places, "<u4")] = True
            return np.packbits(plane)

        for batch in batches:
            for number, once, again in zip(*(c.to_pylist() for c in batch.columns)):
                first, second = filters.setdefault(number, [np.zeros(SLICE // 8, np.uint8) for _ in range(2)])
                new = packed(once)
                second |= first & new | packed(again)
                first |= new
        for number, (_, second) in filters.items():
            yield pa.record_batch([pa.array([number], pa.int32()), pa.array([second.tobytes()])], ["slice", "bits"])

    n = max(1, bits // SLICE)
    sent = small_batches(lines).select("digests").mapInArrow(fill, "slice int, once binary, again binary")
    merged = sent.repartition(n, "slice").mapInArrow(merge, "slice int, bits binary").toArrow()  # bits / 8 bytes
    out = np.zeros((n, SLICE // 8), np.uint8)
    for number, plane in zip(merged["slice"].to_pylist(), merged["bits"].to_pylist()):
        out[number] = np.frombuffer(plane, np.uint8)
    return out.ravel()


def suspected_repeats(docs: DataFrame) -> DataFrame:
    """(id, tie, digest) of all lines that may be in two documents, written to the shared folder."""
    spark = docs.sparkSession
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    n_lines = docs.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    filters = -(-n_lines // FILTER_KEYS) or 1
    bits = 1 << max(13, (-(-n_lines // filters) * BITS_PER_KEY - 1).bit_length())
    folder = new_run_folder(spark, "repeated-lines")
    _digests(docs, filters).write.partitionBy("filter").parquet(f"{folder}/lines")
    lines = spark.read.schema("id long, tie long, digests binary, filter int").parquet(f"{folder}/lines")
    schema = "id long, tie long, digest binary"
    for number in range(filters):
        mine = lines.where(F.col("filter") == number)
        second = spark.sparkContext.broadcast(second_filter(mine, bits))

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            plane = second.value
            for batch in batches:
                sizes = np.array([len(x) // 16 for x in batch.column("digests").to_pylist()], np.int64)
                digests = np.frombuffer(b"".join(batch.column("digests").to_pylist()), "<u8").reshape(-1, 2)
                at = places(digests, bits)
                held = (plane[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=1)
                owner = pa.array(np.repeat(np.arange(len(sizes)), sizes)[held])
                raw = pa.Array.from_buffers(pa.binary(16), int(held.sum()), [None, pa.py_buffer(np.ascontiguousarray(digests[held]))])
                yield pa.record_batch([batch.column("id").take(owner), batch.column("tie").take(owner), raw.cast(pa.binary())], ["id", "tie", "digest"])

        small_batches(mine).select("id", "tie", "digests").mapInArrow(probe, schema).write.parquet(f"{folder}/found/filter={number}")
        second.unpersist()
    return spark.read.schema(schema).parquet(*(f"{folder}/found/filter={n}" for n in range(filters)))


def lines_to_drop(suspects: DataFrame) -> DataFrame:
    """(id, tie, dropped): for each document that loses lines, their digests."""
    with_key = F.when(F.col("tie") == 0, F.col("id"))
    held = suspects.groupBy("digest").agg(F.min(with_key).alias("keeper"), F.max(with_key).alias("last"), F.max(F.col("tie") != 0).alias("keyless"), F.count("*").alias("n"))
    repeated = written(held.where((F.col("keeper") < F.col("last")) | (F.col("keeper").isNotNull() & F.col("keyless"))).select("digest", "keeper", "n"), "line-keepers")
    limit = suspects.count() // 1000
    frequent, rare = repeated.where(F.col("n") > limit), repeated.where(F.col("n") <= limit)
    marked = suspects.join(F.broadcast(frequent.select("digest", F.col("keeper").alias("known"))), "digest", "left")
    rest = marked.where(F.col("known").isNull()).join(rare, "digest").select("digest", "id", "tie", "keeper")
    both = marked.where(F.col("known").isNotNull()).select("digest", "id", "tie", F.col("known").alias("keeper")).unionByName(rest)
    return both.where((F.col("tie") != 0) | (F.col("id") != F.col("keeper"))).groupBy("id", "tie").agg(F.collect_set("digest").alias("dropped"))


def _without(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for text, dropped in texts:
        done = 0
        for part in slices(text):
            kept, n_lines, n_dropped = [], [], []
            for whole, drop in zip(part.cast(pa.binary()).to_pylist(), dropped.slice(done, len(part)).to_pylist()):
                lines = (whole or b"").split(b"\n")
                gone = set(drop or ())
                left = [x for x in lines if line_digest(x) not in gone] if gone else lines
                kept.append(b"\n".join(left))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(left))
            done += len(part)
            yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, into: str = "lines") -> DataFrame:
    """``docs`` with a struct column: ``text`` without lines that an earlier document holds, ``n_lines`` before, and ``n_dropped``.

    ``docs`` has ``doc_id`` and ``text``; a column named as ``into`` is replaced, all others stay.
    """
    drops = lines_to_drop(suspected_repeats(docs.select(F.col("doc_id").cast("long"), "text")))
    keys = [F.col(f"d.{c}") == F.col(f"x.{c}") for c in ("id", "tie")]
    others = [c for c in docs.columns if c not in (into, "text")]
    rows = docs.select(F.struct(*others).alias("row"), F.col("doc_id").cast("long"), "text").select("row", *_keys(), "text")
    joined = small_batches(rows.alias("d").join(drops.alias("x"), keys, "left"))
    without = arrow_udf(_without, "text string, n_lines long, n_dropped long")
    whole = [F.col("d.text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != into]
    return joined.select(*whole, without("d.text", "x.dropped").alias(into))
