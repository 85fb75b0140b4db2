"""Toxicity by nearest labelled examples: exact TF-IDF cosine over a block-max index.

**Examples.** Up to ``EXAMPLES`` labelled documents of either label, picked by a
hash of their key; copies of an example count once. A text's terms are its words
and their beginnings, so that inflected forms meet. Every term of an example is in
its vector. The TF-IDF weight of a term grows with how far its share of toxic examples is from that
of all examples, in either direction (supervised term weighting).

**Index.** Spark tasks weigh the examples' vectors and write them to the shared folder, alike
examples side by side. Each ``BLOCK`` of them also keeps every common term's greatest weight. The
driver only passes the vectors on, at most 2 * ``EXAMPLES`` of them, to the workers.

**Search.** A block's greatest weights bound the cosine of all its examples with a text. The
blocks with the highest bounds are worked out first, and then those whose bound reaches the cosines
found so far; no other can hold one of the ``NEIGHBOURS`` nearest, so these are exact.

**Score.** Neighbours vote, and the closer one is, the more its vote counts; a copy
of the text outvotes all that merely resemble it. The share of toxic votes is
calibrated on the examples themselves, each scored without itself, in Spark tasks.

A text without a known term, such as an empty or null one, gets the share of toxic labels. An empty table gives no rows; without
examples of both labels every text scores the share of toxic labels (0 if none). Repeated rows are scored each.
A column under the result's name is replaced, all others stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickwise.llm.shared import slices, small_batches, worker_state, written
from tickwise.llm.subwords import expand, words_of

EXAMPLES = 3000
NEIGHBOURS = 15
#: Terms in at least one in ``COMMON`` examples are multiplied as a matrix.
COMMON = 20
#: Products that are held at once, apart from those of one text.
PRODUCTS = 2_000_000
BINS = 5
#: Examples whose greatest weights are kept together, and how many such blocks are worked out first.
BLOCK = 64
FIRST = 6
#: Frequent terms that tell kinds of texts apart.
KINDS = 40
#: Texts that score this much or more count as toxic.
THRESHOLD = 0.7
BEGINNINGS = (4, 5, 6, 7)
NON_WORD = bytes(b for b in range(128) if not chr(b).isalnum())


def features(words: pa.Array) -> list[pa.Array]:
    """The terms of each word: itself, and its beginnings of each length in ``BEGINNINGS`` (null where it isn't longer)."""
    longer = pc.utf8_length(words)
    mark, nothing = pa.scalar("^", words.type), pa.scalar("", words.type)
    starts = [pc.binary_join_element_wise(mark, pc.utf8_slice_codeunits(words, 0, k), nothing) for k in BEGINNINGS]
    return [words, *(pc.if_else(pc.greater(longer, k), x, pa.scalar(None, words.type)) for k, x in zip(BEGINNINGS, starts))]


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = EXAMPLES) -> DataFrame:
    """(doc_id, label, terms, counts) of at most ``most`` documents of either label, copies left out."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    picks = [known.where(F.col("label") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for x in (0, 1)]
    picked = F.broadcast(picks[0].unionByName(picks[1]))  # 2 * most rows of two numbers

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state("toxicity")  # frees what other operators kept
        for batch in batches:
            for row in range(batch.num_rows):
                coded, _ = words_of(batch.column("text").slice(row, 1), NON_WORD)
                counts = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
                named = [(x.drop_null(), counts[x.is_valid().to_numpy(zero_copy_only=False)]) for x in features(coded.dictionary)]
                found = pa.table({"term": pa.concat_arrays([x for x, _ in named]), "n": np.concatenate([n for _, n in named])}).group_by("term").aggregate([("n", "sum")])
                lists = [pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), x.combine_chunks()) for x in (found["term"].cast(pa.string()), found["n_sum"].cast(pa.int32()))]
                yield pa.record_batch([batch.column("doc_id").slice(row, 1), batch.column("label").slice(row, 1), *lists], ["doc_id", "label", "terms", "counts"])

    rows = small_batches(docs).select(F.col("doc_id").cast("long"), "text").join(picked, "doc_id")
    found = rows.mapInArrow(terms, "doc_id long, label int, terms array<string>, counts array<int>")
    whole = F.sha2(F.to_json(F.array_sort(F.arrays_zip("terms", "counts"))), 256)
    return written(found.withColumn("whole", whole).dropDuplicates(["label", "whole"]).drop("whole"), "labelled-examples")


def weighed(examples: DataFrame, terms: pa.Table) -> DataFrame:
    """(doc_id, label, kind, codes, weights): the examples' TF-IDF vectors of length 1, written to the shared folder.

    A code is a term's place in ``terms`` (term, support; most frequent first). ``kind`` says which of
    the most frequent terms a text holds, so texts of one language or sort have like values.
    """
    sent = examples.sparkSession.sparkContext.broadcast((terms["term"].combine_chunks(), idf(terms)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state("toxicity")
        names, weight_of = sent.value
        for batch in batches:
            codes, sizes = pc.index_in(batch.column("terms").flatten(), value_set=names).to_numpy(), batch.column("terms").value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            weights = unit(owner, codes, batch.column("counts").flatten().to_numpy(), len(sizes), weight_of)
            kind = np.bincount(owner, np.where(codes < KINDS, 2.0 ** (KINDS - 1 - np.minimum(codes, KINDS - 1)), 0), len(sizes)).astype(np.int64)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (codes.astype(np.int32), weights)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array(kind), *lists], ["doc_id", "label", "kind", "codes", "weights"])

    return written(small_batches(examples).mapInArrow(run, "doc_id long, label int, kind long, codes array<int>, weights array<float>"), "example-vectors")


def idf(terms: pa.Table) -> np.ndarray:
    """What one occurrence of each term weighs: the rarer it is and the more it tells the labels apart, the more."""
    texts, base, support, toxic = (terms[c].to_numpy() for c in ("texts", "base", "support", "toxic"))
    part = lambda p, q: p * np.log(np.where(p > 0, p, 1) / np.where(q > 0, q, 1))
    rate = toxic / support
    return ((np.log(texts / support) + 1) * (1 + support * (part(rate, base) + part(1 - rate, 1 - base)))).astype(np.float32)


def unit(owner: np.ndarray, codes: np.ndarray, counts: np.ndarray, texts: int, weight_of: np.ndarray) -> np.ndarray:
    """Each term's weight in its text's vector of length 1."""
    weight = (1 + np.log(counts)) * weight_of[codes]
    return (weight / np.sqrt(np.bincount(owner, weight**2, texts))[owner]).astype(np.float32)


def postings(sizes: np.ndarray, codes: np.ndarray, weights: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(support, owner, weights) as ``ExampleIndex`` takes them, from the codes and weights of all examples in order."""
    order = np.argsort(codes, kind="stable")
    return np.bincount(codes, minlength=terms), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order], weights[order]


class ExampleIndex:
    """The examples' vectors as a worker searches them."""

    def __init__(self, terms: pa.Array, weight_of: np.ndarray, ids: np.ndarray, labels: np.ndarray, support: np.ndarray, owner: np.ndarray, weights: np.ndarray):
        """``owner`` and ``weights``: the examples that hold each term and its weights there, term by term, ``support`` of
        them for each; the terms of most examples come first."""
        self.terms, self.weight_of, self.ids, self.labels = terms, weight_of, ids, labels
        self.support, self.owner, self.weights = support, owner, weights
        n, blocks = len(ids), -(-len(ids) // BLOCK)
        self.starts = np.cumsum(support) - support
        common = int((support * COMMON >= n).sum())
        self.row = np.where(np.arange(len(support)) < common, np.arange(len(support)), -1)
        # By block, common term and place in the block.
        self.matrix = np.zeros((blocks, common, BLOCK), np.float32)
        for term in range(common):
            at = slice(self.starts[term], self.starts[term] + support[term])
            self.matrix[owner[at] // BLOCK, term, owner[at] % BLOCK] = weights[at]
        self.greatest = np.ascontiguousarray(self.matrix.max(axis=2).T)
        #: Ties go to the smaller key.
        self.by_id = np.argsort(ids, kind="stable")
        self.place = np.argsort(self.by_id)

    def _cosines(self, owner: np.ndarray, terms: np.ndarray, weight: np.ndarray, texts: int, but: np.ndarray | None, most: int) -> np.ndarray:
        """The cosine of each text with each example; -1 where it can't be among the ``most`` highest."""
        width, row = len(self.matrix) * BLOCK, self.row[terms]
        common, rare = row >= 0, row < 0
        vectors = np.zeros((texts, len(self.greatest)), np.float32)
        vectors[owner[common], row[common]] = weight[common]
        sizes = self.support[terms[rare]]
        at = expand(self.starts[terms[rare]], sizes)
        rest = np.bincount(np.repeat(owner[rare] * width, sizes) + self.owner[at], np.repeat(weight[rare], sizes) * self.weights[at], texts * width)
        rest = rest.reshape(texts, -1, BLOCK).astype(np.float32)
        bounds = vectors @ self.greatest + rest.max(axis=2)
        out, least = np.full(rest.shape, -1, np.float32), np.zeros(texts, np.float32)
        first = np.argsort(-bounds, axis=1)[:, : most // BLOCK + FIRST]
        chosen = np.zeros(bounds.shape, bool)
        np.put_along_axis(chosen, first, True, axis=1)
        for _ in range(2):
            for block in np.flatnonzero(chosen.any(axis=0)).tolist():
                who = np.flatnonzero(chosen[:, block])
                out[who, block] = (vectors if len(who) == texts else vectors[who]) @ self.matrix[block] + rest[who, block]
            found = out.reshape(texts, width)
            found[:, len(self.ids) :] = -1
            if but is not None:
                found[np.arange(texts), but] = np.minimum(found[np.arange(texts), but], 0)
            least = np.partition(found, width - most, axis=1)[:, width - most]
            chosen = (bounds >= least[:, None] - 1e-5) & (out[:, :, 0] < 0)
        return found[:, : len(self.ids)]

    def nearest(self, owner: np.ndarray, terms: np.ndarray, counts: np.ndarray, texts: int, but: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(example numbers, cosines) of each text's nearest examples, nearest first.

        ``owner`` numbers the text of each term, in ascending order; ``but`` is one example for each text to leave out.
        """
        n, weight = len(self.ids), unit(owner, terms, counts, texts, self.weight_of)
        most = min(NEIGHBOURS, n)
        keys = np.zeros((texts, most), np.int64)
        work = np.cumsum(np.bincount(owner, np.where(self.row[terms] < 0, self.support[terms], 0), texts) + n) // PRODUCTS
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(work)) + 1, [texts]])
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            own = slice(*np.searchsorted(owner, [a, b]))
            cosines = self._cosines(owner[own] - a, terms[own], weight[own], b - a, but if but is None else but[a:b], most)
            # One number orders by cosine, then by example.
            key = self.place - np.rint(np.maximum(cosines, 0) * 1e6).astype(np.int64) * n
            keys[a:b] = np.sort(np.partition(key, most - 1, axis=1)[:, :most], axis=1)
        return self.by_id[keys % n], np.minimum(-(keys // n) / 1e6, 1.0)

    def votes(self, found: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """The share of toxic votes for each text; NaN where no example shares a term."""
        weight = cosines / (1.01 - cosines)
        total = weight.sum(axis=1)
        return np.where(total > 0, (self.labels[found] * weight).sum(axis=1) / np.where(total > 0, total, 1), np.nan)


class Classifier:
    """The index as it is sent to workers, and what a share of toxic votes means."""

    def __init__(self, sent, share: float):
        self.sent, self.share, self.rates = sent, share, None

    def index(self) -> ExampleIndex:
        """This worker's index, made once."""
        held, kept = self.sent.value, worker_state("toxicity")
        if id(held) not in kept:
            kept.clear()
            kept[id(held)] = ExampleIndex(*held)
        return kept[id(held)]

    def scores(self, votes: np.ndarray) -> np.ndarray:
        if self.rates is None:
            return np.full(len(votes), self.share)
        return np.where(np.isnan(votes), self.share, np.interp(votes * BINS - 0.5, np.arange(BINS), self.rates))


def _calibrate(examples: DataFrame, model: Classifier, base: float) -> np.ndarray:
    """Rates of toxic labels by vote, weighted to the labels' true shares; they never fall as the vote rises."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = model.index()
        number = dict(zip(zip(index.ids.tolist(), index.labels.tolist()), range(len(index.ids))))
        for batch in batches:
            own = np.array([number[x] for x in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "label")))])
            codes = pc.index_in(batch.column("terms").flatten(), value_set=index.terms).to_numpy()
            owner = np.repeat(np.arange(len(own)), batch.column("terms").value_lengths().to_numpy())
            met = index.support[codes] > 1  # the others are unknown without the example itself
            counts = batch.column("counts").flatten().to_numpy()
            votes = index.votes(*index.nearest(owner[met], codes[met], counts[met], len(own), but=own))
            yield pa.record_batch([batch.column("label"), pa.array(votes, from_pandas=True)], ["label", "votes"])

    votes = small_batches(examples).mapInArrow(run, "label int, votes double").where("votes is not null")
    place = F.least(F.floor(F.col("votes") * BINS), F.lit(BINS - 1)).cast("int")
    rows = votes.groupBy(place.alias("place"), "label").count().collect()  # two for each bin at most
    toxic, clean = np.zeros(BINS), np.zeros(BINS)
    for r in rows:
        (toxic if r.label else clean)[r.place] = r["count"]
    toxic, clean = toxic * model.share / base, clean * (1 - model.share) / (1 - base)
    return np.maximum.accumulate((toxic + (np.arange(BINS) + 0.5) / BINS) / (toxic + clean + 1))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = EXAMPLES) -> Classifier:
    """The index of the labelled rows of ``labels`` (doc_id and ``label``) with their texts in ``docs``."""
    spark = docs.sparkSession
    share = labels.where(F.col(label).isin(0, 1)).agg(F.avg(label)).first()[0] or 0.0
    examples = labelled_examples(docs, labels, label, most)
    texts, base = examples.agg(F.count("*"), F.avg("label")).first()
    terms = examples.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("support"), F.sum("label").alias("toxic"))
    terms = terms.withColumn("texts", F.lit(texts)).withColumn("base", F.lit(base or 0.0))
    terms = terms.orderBy(F.desc("support"), "term").toArrow()  # the terms of at most 2 * most texts
    vectors = weighed(examples, terms)
    table = vectors.orderBy("kind", "doc_id", "label").toArrow()
    sizes, codes, weights = pc.list_value_length(table["codes"]).to_numpy(), *(pc.list_flatten(table[c]).to_numpy() for c in ("codes", "weights"))
    ids, known = table["doc_id"].to_numpy(), table["label"].to_numpy()
    del table
    model = Classifier(spark.sparkContext.broadcast((terms["term"].combine_chunks(), idf(terms), ids, known, *postings(sizes, codes, weights, len(terms)))), share)
    if base and base < 1:
        model.rates = _calibrate(examples, model, base)
    return model


def score(df: DataFrame, model: Classifier, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``df`` with a struct column: ``score`` from 0 to 1 and ``evidence``, the keys of the nearest examples."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = model.index()
        for batch in batches:
            for texts in slices(batch):
                coded, ends = words_of(texts, NON_WORD)
                n_words, n_terms = max(len(coded.dictionary), 1), max(len(index.terms), 1)
                known = pc.index_in(pa.concat_arrays(features(coded.dictionary)).cast(pa.string()), value_set=index.terms).fill_null(-1).to_numpy(zero_copy_only=False)
                own, n = np.unique(np.repeat(np.arange(len(texts)), np.diff(ends)) * n_words + coded.indices.to_numpy(), return_counts=True)
                terms = known.reshape(-1, len(coded.dictionary))[:, own % n_words]
                held = terms >= 0
                pairs, at = np.unique((own // n_words * n_terms + terms)[held], return_inverse=True)
                counts = np.bincount(at, np.broadcast_to(n, terms.shape)[held], len(pairs))
                scores, evidence = np.full(len(texts), model.share), [[]] * len(texts)
                if len(index.ids):
                    found, cosines = index.nearest(pairs // n_terms, pairs % n_terms, counts, len(texts))
                    scores = model.scores(index.votes(found, cosines))
                    evidence = [index.ids[x[c > 0]].tolist() for x, c in zip(found[:, :3], cosines[:, :3])]
                yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])

    return small_batches(df).withColumn(into, arrow_udf(run, "score double, evidence array<long>")(F.col(text)))
