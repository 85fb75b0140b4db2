"""Exact top-k inner products: vectors in buckets of like length, each pruned by its own cosine threshold.

Vectors are sorted by length and cut into buckets. Blocks of queries meet the
buckets longest first, and each query keeps its ``k`` best scores so far. A vector
can only enter if its cosine with the query reaches ``worst kept score / (query
length * bucket's greatest length)``:

- above 1 the bucket, and with it every shorter one, is left out;
- at ``COORDINATE_FROM`` or more, the query's largest coordinates bound where a
  candidate's coordinates lie, and only vectors inside the bounds are multiplied;
- below that, only vectors long enough to reach the score are.

The scores of what is left are computed in full, so the result is exact. Ties go
to the smaller id.

Components become ``floor(scale * x)``. A vector that is null, or holds a null or
non-finite component, takes no part; vectors of other sizes than the query's have
no product with it. A row with a null id takes no part either. Rows sharing an id
are separate candidates, but never for their own id, for which the smallest asks.
Vectors without components have a product of 0 with one another. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.shared import small_batches, written

BUCKET = 1024
QUERIES = 512
COORDINATE_FROM = 0.8
COORDINATES = 3
#: Groups of buckets that search side by side for each block of queries.
SPREAD = 4
#: The score of a place that no vector has taken yet.
EMPTY = np.iinfo(np.int64).min


def _packed(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Rows (dim, ids, values) of about ``size`` vectors of one dimension and like length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dim, ids = batch.column("dim").to_numpy(), batch.column("id")
            values = batch.column("v").flatten()
            ends = np.concatenate([[0], np.cumsum(dim)])
            cuts = np.unique(np.concatenate([[0, len(dim)], np.flatnonzero(np.diff(dim)) + 1, np.arange(0, len(dim), size)]))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (ids.slice(a, b - a), values.slice(ends[a], ends[b] - ends[a]))]
                yield pa.record_batch([pa.array([int(dim[a])], pa.int32()), *lists], ["dim", "ids", "v"])

    ordered = vectors.repartitionByRange("dim", F.desc("length")).sortWithinPartitions("dim", F.desc("length"), "id")
    return written(ordered.select("dim", "id", "v").mapInArrow(run, "dim int, ids array<long>, v array<double>"), name)


class Bucket:
    """Vectors of like length, longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lengths = np.sqrt((vectors**2).sum(axis=1))
        self.directions = vectors / np.maximum(self.lengths, 1e-300)[:, None]
        # Doubles hold whole numbers exactly up to 2**53; longer vectors are multiplied as integers.
        self.longest = float(self.lengths[0])

    def candidates(self, query: np.ndarray, length: float, worst: float) -> np.ndarray | slice | None:
        """The vectors that may reach ``worst``; None if there are none."""
        if worst <= 0 or not length:
            return slice(None)
        cosine = worst / (length * self.longest) if self.longest else 2.0
        if cosine > 1 + 1e-9:
            return None
        if cosine < COORDINATE_FROM:
            return slice(0, int(np.searchsorted(-self.lengths, -worst / length * (1 - 1e-9), side="right")))
        inside = np.ones(len(self.ids), bool)
        spread = np.arccos(min(cosine, 1.0)) + 1e-9
        for k in np.argsort(-np.abs(query))[:COORDINATES]:
            angle = np.arccos(np.clip(query[k] / length, -1, 1))
            low, high = np.cos(min(np.pi, angle + spread)), np.cos(max(0.0, angle - spread))
            inside &= (self.directions[:, k] >= low - 1e-9) & (self.directions[:, k] <= high + 1e-9)
        return np.flatnonzero(inside)


def _products(vectors: np.ndarray, queries: np.ndarray, exact: bool) -> np.ndarray:
    return (vectors @ queries.T).astype(np.int64) if exact else vectors.astype(np.int64) @ queries.astype(np.int64).T


def top_k(df: DataFrame, is_query: Column, k: int = 20, *, scale: float = 64.0, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest products of each query row with all other rows."""
    spark = df.sparkSession
    vector = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(embedding), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = df.where(F.col(vec_id).isNotNull() & finite).select(F.col(vec_id).cast("long").alias("id"), vector.alias("v"), F.size(embedding).alias("dim"), is_query.alias("asks"))
    rows = rows.withColumn("length", F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    buckets = _packed(small_batches(rows), BUCKET, "vector-buckets")
    one = rows.where("asks").groupBy("id").agg(F.min(F.struct("v", "dim", "length")).alias("own")).select("id", "own.*")
    queries = _packed(one, QUERIES, "query-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = None, None

        def result() -> pa.RecordBatch:
            ids, scores, own = best
            at = np.nonzero(scores > EMPTY)
            return pa.record_batch([pa.array(ids[at[0]]), pa.array(own[at]), pa.array(scores[at])], ["query_id", "vec_id", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                dim = batch.column("dim")[i].as_py()
                get = lambda name: batch.column(name)[i].values.to_numpy()
                if block != batch.column("block")[i].as_py():
                    if best:
                        yield result()
                    block, ids = batch.column("block")[i].as_py(), get("query_ids")
                    asked = get("q").reshape(len(ids), dim)
                    lengths = np.sqrt((asked**2).sum(axis=1))
                    best = ids, np.full((len(ids), k), EMPTY), np.zeros((len(ids), k), np.int64)
                _, scores, own = best
                bucket = Bucket(get("ids"), get("v").reshape(len(get("ids")), dim))
                exact = bucket.longest * lengths.max(initial=0) < 2**53
                worst = np.where(scores[:, -1] > EMPTY, scores[:, -1], -1)
                open_ = [(j, c) for j in range(len(ids)) if (c := bucket.candidates(asked[j], lengths[j], worst[j])) is not None]
                wide = [j for j, c in open_ if isinstance(c, slice)]
                longest = max([c.indices(len(bucket.ids))[1] for _, c in open_ if isinstance(c, slice)], default=0)
                products = _products(bucket.vectors[:longest], asked[wide], exact)
                found = [(j, bucket.ids[:longest], products[:, n]) for n, j in enumerate(wide)]
                found += [(j, bucket.ids[c], _products(bucket.vectors[c], asked[j : j + 1], exact)[:, 0]) for j, c in open_ if not isinstance(c, slice) and len(c)]
                for j, others, score in found:
                    ok = (score >= scores[j, -1]) & (others != ids[j])
                    if ok.any():
                        both, of = np.concatenate([scores[j], score[ok]]), np.concatenate([own[j], others[ok]])
                        order = np.lexsort((of, -both, both == EMPTY))[:k]
                        scores[j], own[j] = both[order], of[order]
        if best:
            yield result()

    # The stated queries meet all vectors, block by block; a part of the buckets is searched by one task.
    spread = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    asked = queries.select(F.monotonically_increasing_id().alias("block"), "dim", F.col("ids").alias("query_ids"), F.col("v").alias("q"), spread)
    held = buckets.withColumn("longest", F.aggregate(F.slice("v", 1, F.col("dim")), F.lit(0.0), lambda s, x: s + x * x)).withColumn("part", F.pmod(F.hash("ids"), F.lit(SPREAD)))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    met = asked.join(held, ["dim", "part"]).repartition(tasks, "block", "part").sortWithinPartitions("block", "part", F.desc("longest"))
    found = met.select("block", "dim", "query_ids", "q", "ids", "v").mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
