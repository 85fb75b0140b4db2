"""Benchmark texts inside training documents, by a stored positional inverted index.

**Index.** Each row of the index table is a block of whole documents of a few
megabytes: its distinct terms, and for each term the ascending word positions
where it stands. Blocks are independent, so the index grows with the documents
and is searched in parallel; it is written once and serves any number of test sets.

**Exact phrases.** A test item's windows are its runs of ``window`` consecutive
words; a shorter item is one window. Starting from a window's rarest term in the
block, the position lists are shifted to the window's start and intersected.

**Proximity.** ``near`` instead finds places where every word of an item stands
within a distance of its rarest word.

Words are lower-cased (A-Z) runs of letters, digits and anything outside ASCII.
Null and empty texts have no words, and an item without words matches nothing.
Words of an item without an id are hit, but only items with one are listed.
Rows that share a document key stay separate documents. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.shared import slices, small_batches, written
from tickwise.llm.subwords import expand, words_of

WINDOW = 13
#: ASCII characters that end a word.
NON_WORD = bytes(b for b in range(128) if not chr(b).isalnum())
#: Characters of test texts searched for at once.
SLICE_CHARS = 1_000_000
INDEX = "doc_ids array<long>, ends array<int>, terms array<string>, term_ends array<int>, positions array<int>"


def _list(values) -> pa.Array:
    """One list value."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def build_index(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of whole documents, written to the shared folder; one row per block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                coded, ends = words_of(texts, NON_WORD)
                codes = coded.indices.to_numpy()
                order = np.argsort(codes, kind="stable").astype(np.int32)
                counts = np.bincount(codes, minlength=len(coded.dictionary))
                columns = [batch.column(0).slice(done, len(texts)), ends[1:].astype(np.int32), coded.dictionary.cast(pa.string()), np.cumsum(counts).astype(np.int32), order]
                yield pa.record_batch([_list(x) for x in columns], ["doc_ids", "ends", "terms", "term_ends", "positions"])
                done += len(texts)

    blocks = small_batches(df).select(F.col(doc_id).cast("long"), text).mapInArrow(run, INDEX)
    return written(blocks.select(F.monotonically_increasing_id().alias("block"), "*"), "phrase-index", together=1)


class Block:
    """The position lists of one index row."""

    def __init__(self, terms: pa.Array, term_ends: np.ndarray, positions: np.ndarray, ends: np.ndarray):
        self.terms, self.ends, self.positions = terms, ends, positions
        self.stops = np.concatenate([term_ends, [0]])
        self.starts = np.concatenate([[0], term_ends[:-1], [0]]) if len(term_ends) else np.zeros(1, np.int64)

    def codes(self, words: pa.Array) -> np.ndarray:
        """The number of each word's list; -1 for a word that the block lacks."""
        return pc.index_in(words, value_set=self.terms).fill_null(-1).to_numpy(zero_copy_only=False)

    def list(self, term: int) -> np.ndarray:
        return self.positions[self.starts[term] : self.stops[term]]

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, positions, side="right")

    def phrase(self, terms: np.ndarray) -> np.ndarray:
        """Positions where the terms follow one another within one document."""
        by_count = np.argsort((self.stops - self.starts)[terms], kind="stable").tolist()
        found = self.list(terms[by_count[0]]) - by_count[0]
        for offset in by_count[1:]:
            other = self.list(terms[offset])
            at = np.minimum(np.searchsorted(other, found + offset), len(other) - 1)
            found = found[other[at] == found + offset]
            if not len(found):
                return found
        found = found[found >= 0]
        return found[self.document(found) == self.document(found + len(terms) - 1)]

    def near(self, terms: np.ndarray, distance: int) -> np.ndarray:
        """Positions of the rarest term with every other term within ``distance`` words in the same document."""
        rarest, *others = np.unique(terms)[np.argsort((self.stops - self.starts)[np.unique(terms)], kind="stable")]
        found = self.list(rarest)
        for term in others:
            other = self.list(term)
            right = np.searchsorted(other, found)
            ok = np.zeros(len(found), bool)
            for at in (right - 1, right):
                close = other[np.clip(at, 0, len(other) - 1)]
                ok |= (np.abs(close - found) <= distance) & (self.document(close) == self.document(found))
            found = found[ok]
        return found


def _search(index: DataFrame, items: DataFrame, item_id: str, text: str, window: int, distance: int | None) -> DataFrame:
    """(block, doc, item, begin, end): word spans of matches, joined where they touch; positions count from the document's start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row].values
                ends = get("ends").to_numpy()
                block = Block(get("terms"), get("term_ends").to_numpy(), get("positions").to_numpy(), ends)
                coded, bounds = words_of(get("texts"), NON_WORD)
                codes = block.codes(coded.dictionary.cast(pa.string()))[coded.indices.to_numpy()]
                size = np.diff(bounds)
                width = np.minimum(size, window if distance is None else size)
                runs = np.where(size, size - width + 1, 0)
                starts, widths, owner = expand(bounds[:-1], runs), np.repeat(width, runs), np.repeat(np.arange(len(size)), runs)
                absent = np.concatenate([[0], np.cumsum(codes < 0)])
                hits = []
                for at in np.flatnonzero(absent[starts + widths] == absent[starts]).tolist():
                    terms = codes[starts[at] : starts[at] + widths[at]]
                    found = block.phrase(terms) if distance is None else block.near(terms, distance)
                    if len(found):
                        hits.append((np.full(len(found), owner[at]), found, found + (widths[at] if distance is None else 1)))
                if not hits:
                    continue
                item, begin, end = (np.concatenate(x).astype(np.int64) for x in zip(*hits))
                doc = block.document(begin)
                order = np.lexsort((end, begin, doc, item))
                item, begin, end, doc = item[order], begin[order], end[order], doc[order]
                new = np.concatenate([[True], (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (begin[1:] > end[:-1])])
                first, last = np.flatnonzero(new), np.concatenate([np.flatnonzero(new)[1:] - 1, [len(new) - 1]])
                base = np.concatenate([[0], ends])[doc[first]]
                ids = get("item_ids").take(pa.array(item[first]))
                columns = [pa.array(np.full(len(first), batch.column("block")[row].as_py())), pa.array(doc[first]), ids, pa.array(begin[first] - base), pa.array(end[last] - base)]
                yield pa.record_batch(columns, ["block", "doc", "item", "begin", "end"])

    sized = items.select(F.col(item_id).cast("string").alias("item"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    parts = int((sized.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE_CHARS) + 1
    queries = sized.groupBy(F.pmod(F.xxhash64("item"), F.lit(parts)).cast("int").alias("part")).agg(F.collect_list(F.struct("item", "text")).alias("items"))
    queries = queries.select("part", F.col("items.item").alias("item_ids"), F.col("items.text").alias("texts"))
    queries = F.broadcast(queries) if parts <= 16 else queries  # each part holds about SLICE_CHARS characters
    pairs = index.drop("doc_ids").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(queries, "part")
    return pairs.mapInArrow(run, "block long, doc long, item string, begin long, end long")


def phrases(index: DataFrame, items: DataFrame, *, window: int = WINDOW, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Exact matches of the items' windows: (block, doc, item, begin, end) spans."""
    return _search(index, items, item_id, text, window, None)


def near(index: DataFrame, items: DataFrame, distance: int, *, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Places where all words of an item stand within ``distance`` words of its rarest one."""
    return _search(index, items, item_id, text, 0, distance)


def contamination(df: DataFrame, items: DataFrame, *, window: int = WINDOW, percent: int = 5, item_id: str = "item_id", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated) of each document.

    ``n_hit`` words lie in matched windows; a document is contaminated when they
    are at least ``percent`` percent of its words. ``items`` are the matched items, ascending as text.
    """
    index = build_index(df, doc_id, text)
    spans = phrases(index, items, window=window, item_id=item_id, text="text")
    before = Window.partitionBy("block", "doc").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0))))
    hits = spans.withColumn("fresh", fresh).groupBy("block", "doc").agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    begins = F.slice(F.concat(F.array(F.lit(0)), "ends"), F.lit(1), F.size("ends"))
    # Sizes are worked out by block: a row for each document must not carry the block's arrays.
    sizes = F.zip_with("ends", begins, lambda end, begin: (end - begin).cast("long"))
    docs = index.select("block", F.posexplode(F.zip_with("doc_ids", sizes, lambda key, n: F.struct(key.alias("doc_id"), n.alias("n_words")))).alias("doc", "found"))
    rows = docs.select("block", F.col("doc").cast("long"), "found.doc_id", "found.n_words").join(hits, ["block", "doc"], "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated")
    )
