"""How far the sources of each language differ in their words, and by which words.

**First pass.** The documents of a language that hold each term are counted exactly; terms
in fewer than ``least`` documents go.

**Second pass.** The terms left are dealt to shards of about ``SHARD`` terms, each with a
minimal perfect hash built in its own task. The shards are broadcast, at most ``SENT`` of
them at once, and each term found in a text adds one to a slot of its (language, source)
group. A larger vocabulary takes more passes over the texts, not larger broadcasts.

**Divergence.** With V terms kept in a language and N occurrences of them in a group, a term
that occurs c times there has the share p = 1 + floor(1e9 * (c + 2) / (N + 2 V)). Two shares
differ by floor((p - q)^2 / (p + q)). All of it is worked out in whole numbers.

Terms are runs of letters, A-Z in lower case; every character outside ASCII counts as a letter.
Null texts, languages and sources count as empty strings. Repeated rows count each time.
A group without terms still has its shares. An empty table gives no rows. The result holds a row for
each two sources of a language, so sources are taken to be feeds or collections, not single pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.perfect_hash import PerfectHash, hashes
from tickwise.llm.shared import slices, small_batches, written
from tickwise.llm.subwords import words_of

NON_LETTER = bytes(b for b in range(128) if not chr(b).isalpha())
SHARD = 1 << 14
#: Shards broadcast at once: about four million terms.
SENT = 256
#: Slots that a task holds before it sends its counts (128 MB).
SLOTS = 1 << 24
UNIT = 1000


def _texts(docs: DataFrame) -> DataFrame:
    return small_batches(docs).select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))


def frequent_terms(texts: DataFrame, least: int) -> DataFrame:
    """(lang, term) of terms in at least ``least`` documents of the language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch.column("text")):
                lang = batch.column("lang").slice(done, len(part)).dictionary_encode()
                done += len(part)
                coded, ends = words_of(part, NON_LETTER)
                n = max(len(coded.dictionary), 1)
                held = np.unique(np.repeat(np.arange(len(part)), np.diff(ends)) * n + coded.indices.to_numpy())
                pairs, docs = np.unique(lang.indices.to_numpy()[held // n] * n + held % n, return_counts=True)
                columns = [lang.dictionary.take(pa.array(pairs // n)), coded.dictionary.cast(pa.string()).take(pa.array(pairs % n)), pa.array(docs)]
                yield pa.record_batch(columns, ["lang", "term", "docs"])

    found = texts.select("lang", "text").mapInArrow(run, "lang string, term string, docs long")
    return found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).select("lang", "term")


def perfect_hashes(terms: DataFrame, first: dict[str, tuple[int, int]]) -> DataFrame:
    """(lang, shard, sizes, taken, words) of each shard; ``first`` gives each language's first shard and their number."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.array([first[x] for x in batch.column("lang").to_pylist()], np.int64).reshape(-1, 2)
            words = batch.column("term").to_numpy(zero_copy_only=False)
            shard = place[:, 0] + (hashes(words, UNIT) % place[:, 1].astype(np.uint64)).astype(np.int64)
            yield pa.record_batch([*batch.columns, pa.array(shard)], ["lang", "term", "shard"])

    def build(table: pa.Table) -> pa.Table:
        sizes, taken, words = PerfectHash.tables(table["term"].to_numpy())
        row = {"lang": table["lang"][0].as_py(), "shard": table["shard"][0].as_py(), "sizes": sizes, "taken": taken, "words": words.tolist()}
        return pa.Table.from_pylist([row], pa.schema([("lang", pa.string()), ("shard", pa.int64()), ("sizes", pa.list_(pa.int64())), ("taken", pa.binary()), ("words", pa.list_(pa.string()))]))

    dealt = terms.mapInArrow(deal, "lang string, term string, shard long")
    return dealt.groupBy("shard").applyInArrow(build, "lang string, shard long, sizes array<long>, taken binary, words array<string>")


class SlotCounts:
    """Counts of the terms of some shards, one dense row of slots for each (language, source) group."""

    def __init__(self, shards: list[dict], first: dict[str, tuple[int, int]]):
        self.first, self.tables, self.start, self.width = first, {}, {}, {}
        for row in shards:
            self.tables[row["shard"]] = PerfectHash(row["sizes"], row["taken"], pa.array(row["words"], pa.string()))
            self.start[row["shard"]] = self.width.get(row["lang"], 0)
            self.width[row["lang"]] = self.start[row["shard"]] + len(row["words"])
        self.clear()

    def clear(self) -> None:
        self.rows: dict[tuple[str, str], np.ndarray] = {}
        self.used = 0

    def slots(self, lang: str, words: np.ndarray) -> np.ndarray:
        """The slot of each word in a row of the language; -1 if it isn't a term here."""
        out = np.full(len(words), -1)
        base, number = self.first[lang]
        shard = base + (hashes(words, UNIT) % np.uint64(number)).astype(np.int64)
        for s in np.unique(shard).tolist():
            if s in self.tables:
                own = np.flatnonzero(shard == s)
                place = self.tables[s].find(words[own])
                out[own] = np.where(place < 0, -1, place + self.start[s])
        return out

    def add(self, lang: str, source: str, slots: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Count the slots of a group's terms; yields all counts so far if there is no room for another group."""
        if (lang, source) not in self.rows:
            if self.rows and self.used + self.width[lang] > SLOTS:
                yield from self.sent()
            self.rows[lang, source] = np.zeros(self.width[lang], np.int64)
            self.used += self.width[lang]
        np.add.at(self.rows[lang, source], slots, 1)

    def sent(self) -> Iterator[pa.RecordBatch]:
        """(lang, source, shard, slots, counts) of all counts above 0, which start anew."""
        for (lang, source), row in self.rows.items():
            for s in range(self.first[lang][0], sum(self.first[lang])):
                if s in self.tables:
                    own = row[self.start[s] : self.start[s] + len(self.tables[s].words)]
                    at = np.flatnonzero(own)
                    if len(at):
                        yield pa.RecordBatch.from_pylist([{"lang": lang, "source": source, "shard": s, "slots": at.astype("<u4").tobytes(), "counts": own[at].astype("<i8").tobytes()}])
        self.clear()


COUNTS = "lang string, source string, shard long, slots binary, counts binary"


def recount(texts: DataFrame, shards: list[dict], first: dict[str, tuple[int, int]]) -> DataFrame:
    """Counts of the shards' terms by group, as each task sends them."""
    sent = texts.sparkSession.sparkContext.broadcast((shards, first))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = SlotCounts(*sent.value)
        for batch in batches:
            done = 0
            for part in slices(batch.column("text")):
                lang, source = (batch.column(c).slice(done, len(part)).dictionary_encode() for c in ("lang", "source"))
                done += len(part)
                coded, ends = words_of(part, NON_LETTER)
                words, codes = coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy()
                groups = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
                order = np.argsort(np.repeat(groups, np.diff(ends)), kind="stable")
                codes = codes[order]
                present, sizes = np.unique(groups, return_inverse=True)
                stops = np.cumsum(np.bincount(sizes, np.diff(ends), len(present))).astype(int).tolist()
                slot_of = {}
                for group, a, b in zip(present.tolist(), [0, *stops], stops):
                    name, source_name = lang.dictionary[group // len(source.dictionary)].as_py(), source.dictionary[group % len(source.dictionary)].as_py()
                    if name in held.width and b > a:
                        if name not in slot_of:
                            slot_of[name] = held.slots(name, words)
                        slots = slot_of[name][codes[a:b]]
                        yield from held.add(name, source_name, slots[slots >= 0])
        yield from held.sent()

    return texts.mapInArrow(run, COUNTS)


def merged(counts: DataFrame) -> DataFrame:
    """One row for each group and shard, with the sum of its counts as ``n``.

    Rows come sorted, so a task holds the slots of one group and shard at a time, however many tasks sent some.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, np.zeros(0, np.int64)

        def row() -> pa.RecordBatch:
            at = np.flatnonzero(total)
            return pa.RecordBatch.from_pylist([dict(zip(("lang", "source", "shard"), key)) | {"slots": at.astype("<u4").tobytes(), "counts": total[at].tobytes(), "n": int(total.sum())}])

        for batch in batches:
            for *own, slots, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if own != key:
                    if key is not None:
                        yield row()
                    key, total = own, np.zeros(0, np.int64)
                at = np.frombuffer(slots, "<u4")
                if at[-1] >= len(total):
                    total = np.concatenate([total, np.zeros(int(at[-1]) + 1 - len(total), np.int64)])
                total[at] += np.frombuffer(counts, "<i8")
        if key is not None:
            yield row()

    keys = ["lang", "source", "shard"]
    return small_batches(counts).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, f"{COUNTS}, n long")


def shares(counts: np.ndarray, n: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(1e9 * (counts + 2) / (n + 2 * terms)), by long division, so that no product leaves 64 bits."""
    below = n + 2 * terms
    out, rest = np.zeros_like(counts), counts + 2
    for _ in range(3):
        digit, rest = np.divmod(rest * UNIT, below)
        out = out * UNIT + digit
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(top: int):
    """Compares all sources of a language over the terms of one shard."""

    def run(groups: pa.Table, shard: pa.Table) -> pa.Table:
        words = shard["words"][0].values
        sources, n, terms = groups["source"].to_pylist(), groups["n"].to_numpy(), groups["terms"][0].as_py()
        counts = np.zeros((len(sources), len(words)), np.int64)
        for row, slots, own in zip(counts, groups["slots"].to_pylist(), groups["counts"].to_pylist()):
            if slots:
                row[np.frombuffer(slots, "<u4")] = np.frombuffer(own, "<i8")
        p, q = shares(counts, n[:, None], terms), shares(counts.sum(axis=0), n.sum(), terms)
        out = []
        names = np.array([w.encode() for w in words.to_pylist()], object)
        for i, source in enumerate(sources):
            sums = difference(p[i], p).sum(axis=1)
            out += [(source, "pair", other, int(v)) for j, (other, v) in enumerate(zip(sources, sums)) if j != i]
            more = np.flatnonzero((counts[i] > 0) & (p[i] > q))
            values = difference(p[i][more], q[more])
            if len(more) > top:
                least = np.partition(values, len(values) - top)[len(values) - top]
                more, values = more[values >= least], values[values >= least]
            best = sorted(zip((-values).tolist(), names[more]))[:top]
            out += [(source, "term", word.decode(), -v) for v, word in best]
        lang = groups["lang"][0].as_py()
        columns = list(zip(*out)) or [[], [], [], []]
        return pa.table([pa.array([lang] * len(out), pa.string()), *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int64())))], ["lang", "source", "part", "item", "value"])

    return run


def divergence(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) of every (lang, source) group of ``docs``.

    Part ``pair``: by how much the shares of all terms differ from those of each other source of
    the language. Part ``term``: the ``top`` terms that are more frequent in the group than in its language, by
    how much their share differs. Ranks start at 1 with the highest value; ties go to the smaller item.
    """
    texts = _texts(docs)
    terms = written(frequent_terms(texts, least), "frequent-terms")
    per_lang = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    first, shards = {}, 0
    for lang, n in per_lang.collect():  # one row for each language
        first[lang] = shards, -(-n // SHARD)
        shards += first[lang][1]
    tables = written(perfect_hashes(terms, first), "perfect-hashes")
    sent = [recount(texts, tables.where(F.col("shard").between(at, at + SENT - 1)).toArrow().to_pylist(), first) for at in range(0, shards, SENT)]
    groups = written(texts.select("lang", "source").distinct(), "groups")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    alone = groups.join(per_lang, "lang", "left_anti")
    # Languages without a frequent term: their sources differ in nothing.
    pairs = alone.join(alone.select("lang", F.col("source").alias("item")), "lang").where(F.col("source") != F.col("item"))
    found = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    if sent:
        counts = sent[0]
        for more in sent[1:]:
            counts = counts.unionByName(more)
        counts = written(merged(counts), "term-counts")
        totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
        sized = groups.join(per_lang, "lang").join(totals, ["lang", "source"], "left").fillna(0, ["n"])
        rows = sized.join(tables.select("lang", "shard"), "lang").join(counts.drop("n"), ["lang", "source", "shard"], "left")
        words = tables.select(F.col("shard").alias("number"), "words")
        compared = rows.groupBy("shard").cogroup(words.groupBy("number")).applyInArrow(_compare(top), "lang string, source string, part string, item string, value long")
        found = found.unionByName(compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    ranked = found.withColumn("rank", rank)
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
