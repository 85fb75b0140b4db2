"""Near-duplicate documents by word shingles: MinHash tables find candidates, full sets confirm them.

A document's set holds its distinct shingles of ``words`` consecutive words;
shorter texts give their whole word sequence as one shingle, texts without words
an empty set that links with nothing. Two documents are linked when their sets
share at least ``similarity`` of their union; a component is everything that
links reach.

**Tables.** Two collections of ``HALVES`` short MinHash keys are made for each
document, and a table key joins one key of either: ``HALVES`` squared tables from
``2 * HALVES`` keys. A pair at similarity 0.8 shares no table key once in about
2,700 pairs, one at 0.9 once in millions.

**Links.** Equal sets are one class, and only classes go on. In each bucket every
class is compared with a centre picked by hash, with ``ORDERS`` orders over the
tables; that joins most of a group at one comparison a bucket row. Where a bucket
then still holds several components, all classes outside its largest one are held
against the others. A set's parity bits rule out most of those pairs inside the
join: each shingle that only one of two sets has turns over one bit, so the bits in
which they differ never outnumber such shingles. No possible link is left out.

Rows that share a document key stay separate documents. A null key takes part in
no links: its component is null and it is kept. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.shared import slices, small_batches, written
from tickwise.llm.subwords import expand, words_of

HALVES = 12
HALF_ROWS = 3
#: Members of a bucket that its classes are first compared with: the first by each of so many orders.
ORDERS = 3
#: 64-bit words of parity bits for each set.
PARITY_WORDS = 16


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit shingle hashes of each text, ascending, one text after another, and their numbers."""
    coded, ends = words_of(texts)
    names = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    hashes = pd.util.hash_array(names, categorize=False)[coded.indices.to_numpy()] if len(names) else np.empty(0, np.uint64)
    hashes = np.concatenate([hashes, np.zeros(words, np.uint64)])
    n = np.diff(ends)
    shingles = np.where(n, np.maximum(n - words + 1, 1), 0)
    at, stop = expand(ends[:-1], shingles), np.repeat(ends[1:], shingles)
    found = np.full(len(at), words, np.uint64)
    for j in range(words):
        found = _mix(found ^ np.where(at + j < stop, hashes[at + j], 0).astype(np.uint64))
    parts = [np.unique(x) for x in np.split(found, np.cumsum(shingles)[:-1])] if len(n) else []
    return np.concatenate(parts) if parts else found, np.fromiter(map(len, parts), np.int64, len(parts))


def half_keys(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``2 * HALVES`` short keys of each non-empty set, each of ``HALF_ROWS`` MinHash values."""
    starts = np.cumsum(counts) - counts
    seeds = _mix(np.arange(1, 2 * HALVES * HALF_ROWS + 1, dtype=np.uint64))
    keys = np.zeros((len(counts), 2 * HALVES), np.uint64)
    for k, seed in enumerate(seeds):
        least = np.minimum.reduceat((hashes ^ seed) * (seed | np.uint64(1)), starts)
        keys[:, k // HALF_ROWS] = _mix(keys[:, k // HALF_ROWS] ^ least)
    return keys


def parities(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``PARITY_WORDS`` words for each set: a bit is on if an odd number of its shingles fall on it."""
    words = np.zeros(len(counts) * PARITY_WORDS, np.uint64)
    place = (_mix(hashes) >> np.uint64(32)) % np.uint64(64 * PARITY_WORDS)
    row = np.repeat(np.arange(len(counts)) * PARITY_WORDS, counts)
    np.bitwise_xor.at(words, row + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return words.view(np.int64)


def signatures(df: DataFrame, words: int, doc_id: str, text: str) -> DataFrame:
    """(doc_id, n_shingles, key_a, key_b, halves, parity) of each row; both keys are equal for equal sets only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                hashes, counts = shingle_sets(texts, words)
                full = np.flatnonzero(counts)
                halves, keys = np.zeros((len(counts), 2 * HALVES), np.int64), np.zeros((len(counts), 2), np.int64)
                if len(full):
                    halves[full] = half_keys(hashes, counts[full]).view(np.int64)
                    starts = (np.cumsum(counts) - counts)[full]
                    keys[full, 0] = np.add.reduceat(_mix(hashes), starts).view(np.int64)
                    keys[full, 1] = np.add.reduceat(_mix(hashes ^ np.uint64(977)), starts).view(np.int64)
                rows = np.arange(len(counts) + 1, dtype=np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(rows * n), pa.array(x)) for n, x in ((2 * HALVES, halves.ravel()), (PARITY_WORDS, parities(hashes, counts)))]
                yield pa.record_batch(
                    [batch.column(0).slice(done, len(texts)), pa.array(counts), pa.array(keys[:, 0]), pa.array(keys[:, 1]), *lists],
                    ["doc_id", "n_shingles", "key_a", "key_b", "halves", "parity"],
                )
                done += len(texts)

    return small_batches(df).select(F.col(doc_id).cast("long"), text).mapInArrow(run, "doc_id long, n_shingles long, key_a long, key_b long, halves array<long>, parity array<long>")


def _buckets(classes: DataFrame) -> DataFrame:
    """(bucket, table, node): each class in each of its tables."""
    pairs = F.explode(F.sequence(F.lit(0), F.lit(HALVES * HALVES - 1))).alias("table")
    left, right = F.col("halves")[(F.col("table") / HALVES).cast("int")], F.col("halves")[F.col("table") % HALVES + HALVES]
    return classes.select("node", "halves", pairs).select(F.xxhash64("table", left, right).alias("bucket"), "table", "node")


def _other_pairs(members: DataFrame, classes: DataFrame, label: DataFrame, percent: int) -> DataFrame:
    """(a, b) of one bucket but different components (``label``) that sizes and parity bits allow to be links."""
    parts = members.select("bucket", "node").join(label, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("part"))
    sizes = parts.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("size"))
    mixed = sizes.groupBy("bucket").agg(F.count(F.lit(1)).alias("parts"), F.max_by("part", F.struct("size", "part")).alias("largest")).where("parts > 1").select("bucket", "largest")
    held = written(parts.join(mixed, "bucket").join(classes.select("node", "n", "parity"), "node"), "mixed-buckets")
    outside = held.where("part != largest").select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("node", "part", "n", "parity")))
    turned = reduce(add, (F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])) for i in range(PARITY_WORDS)))
    most = (100 - percent) * (F.col("n") + F.col("other_n"))
    possible = ((100 + percent) * F.abs(F.col("n") - F.col("other_n")) <= most) & ((100 + percent) * turned <= most)
    # Two classes outside the largest component meet twice; one of the two is enough.
    once = (F.col("part") == F.col("largest")) | (F.col("node") < F.col("other_node"))
    return held.join(outside, "bucket").where((F.col("part") != F.col("other_part")) & once & possible).select(*_pair("node", "other_node")).distinct()


def _pair(a: str, b: str) -> tuple[Column, Column]:
    return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")


def _confirmed(pairs: DataFrame, df: DataFrame, classes: DataFrame, words: int, percent: int, doc_id: str, text: str) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                hashes, counts = shingle_sets(texts, words)
                offsets = np.concatenate([[0], np.cumsum(counts)])
                starts = np.flatnonzero(counts)
                key = np.zeros(len(counts), np.int64)
                if len(starts):
                    key[starts] = np.add.reduceat(_mix(hashes), offsets[:-1][starts]).view(np.int64)
                sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.record_batch([batch.column(0).slice(done, len(texts)), pa.array(key), sets], ["node", "key_a", "set"])
                done += len(texts)

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(classes.select("node", "key_a"), "node")
    needed = df.select(F.col(doc_id).cast("long").alias("node"), F.col(text).alias("text")).join(nodes.select("node").distinct(), "node", "left_semi")
    sets = needed.mapInArrow(run, "node long, key_a long, set array<long>").join(nodes, ["node", "key_a"]).dropDuplicates(["node", "key_a"])
    sets = written(sets.select("node", "set"), "shingle-sets", compression="none")
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def near_duplicates(df: DataFrame, *, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): the component's smallest key, and whether the row has that key."""
    rows = written(signatures(df, words, doc_id, text), "signatures")
    classes = written(
        rows.where("n_shingles > 0 and doc_id is not null").groupBy("key_a", "key_b").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("halves").alias("halves"), F.first("parity").alias("parity")),
        "set-classes",
    )
    buckets = _buckets(classes)
    # A node's place in an order is its key with some bits turned over, so the first place gives back its node.
    turned = F.xxhash64(F.col("table") % ORDERS)
    first_of = buckets.groupBy("bucket", "table").agg(F.count(F.lit(1)).alias("members"), F.min(F.col("node").bitwiseXOR(turned)).alias("place"))
    shared = written(first_of.where("members > 1").select("bucket", F.col("place").bitwiseXOR(turned).alias("b")), "buckets")
    full = written(buckets.join(shared, "bucket"), "bucket-members")
    first = written(full.where("node != b").select(*_pair("node", "b")).distinct(), "first-pairs")
    links = written(_confirmed(first, df, classes, words, percent, doc_id, text), "first-links")
    others = _other_pairs(full, classes, connected_components(links), percent).join(first, ["a", "b"], "left_anti")
    more = _confirmed(written(others, "other-pairs"), df, classes, words, percent, doc_id, text)
    label = connected_components(links.unionByName(more))

    known = classes.join(label, "node", "left").select("key_a", "key_b", F.coalesce("component", "node").alias("component_id"))
    joined = rows.drop("halves", "parity").join(known, ["key_a", "key_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
