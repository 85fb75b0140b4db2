"""Language of whole texts by a small convolutional network over bytes, trained in numpy.

The network reads fixed windows of ``WINDOW`` bytes. Filters of several widths
slide over the bytes, each keeps its largest response in the window, and a
softmax over those gives the language. As its input is one byte value at each
place, a filter is a sum of table entries; for prediction, entries of adjacent
bytes are added up beforehand. A text's prediction averages over all its
windows, by their length, so every byte counts.

Training takes up to ``EXAMPLES`` labelled texts of each language, picked by a
hash of their key. A null text, or one without a letter, is ``und`` with score 0.
An empty table gives no rows; without labelled texts every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickwise.llm.shared import slices, small_batches

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EXAMPLES = 800
STEPS = 900
UNKNOWN = "und"


def labelled_texts(docs: DataFrame, lang: str = "lang", most: int = EXAMPLES) -> list:
    """Rows (lang, text) of about ``most`` texts of each language, 4,000 characters from each at most."""
    known = docs.where(F.col(lang).isNotNull() & F.col("text").rlike(r"\p{L}") & F.col("doc_id").isNotNull())
    counts = known.groupBy(lang).count().collect()  # one row per language
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    wanted = F.lit(False)
    for row in counts:
        wanted = wanted | ((F.col(lang) == row[0]) & (place < int(1_000_000 * min(1.0, most / row[1]))))
    start = (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - 3999, F.lit(1))) + 1).cast("int")
    return known.where(wanted).select(F.col(lang).alias("lang"), F.substring("text", start, F.lit(4000)).alias("text")).limit(2 * most * max(len(counts), 1)).collect()


class ByteNetwork:
    """Tables ``filters[width][place, byte, filter]``, and a softmax layer over the pooled responses."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.layer = random.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, max(len(languages), 1))).astype(np.float32)

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        values, places = [], []
        for width, table in zip(WIDTHS, self.filters):
            span = windows.shape[1] - width + 1
            response = sum(table[j][windows[:, j : j + span]] for j in range(width))
            at = response.argmax(axis=1)
            places.append(at)
            values.append(np.take_along_axis(response, at[:, None], 1)[:, 0])
        return np.tanh(np.concatenate([*values, np.ones((len(windows), 1), np.float32)], axis=1)), places

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = STEPS, batch: int = 64, seed: int = 11) -> None:
        """Adam on random windows of random length; every language is drawn equally often."""
        random = np.random.default_rng(seed)
        by_label = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        weights = [*self.filters, self.layer]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            target = random.integers(0, len(self.languages), batch)
            windows = np.zeros((batch, WINDOW), np.uint8)
            for i, k in enumerate(target):
                text = texts[random.choice(by_label[k])]
                size = min(len(text), WINDOW if i % 2 else int(random.integers(6, WINDOW)))
                start = int(random.integers(0, len(text) - size + 1))
                windows[i, :size] = np.frombuffer(text, np.uint8, size, start)
            pooled, places = self._pooled(windows)
            error = softmax(pooled @ self.layer)
            error[np.arange(batch), target] -= 1
            error /= batch
            back = (error @ self.layer.T) * (1 - pooled**2)
            gradients = [np.zeros_like(w) for w in self.filters] + [pooled.T @ error]
            for f, (width, at) in enumerate(zip(WIDTHS, places)):
                part = back[:, f * FILTERS : (f + 1) * FILTERS]
                for j in range(width):
                    np.add.at(gradients[f][j], (np.take_along_axis(windows, at + j, 1), np.arange(FILTERS)), part)
            for w, g, m, v in zip(weights, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def prepare(self) -> None:
        """Tables over adjacent byte pairs, made once per worker."""
        self.pairs = [[(t[j][:, None] + t[j + 1][None]).reshape(-1, FILTERS) for j in range(0, len(t) - 1, 2)] for t in self.filters]

    def windows(self, data: np.ndarray) -> np.ndarray:
        """Language probabilities of rows of ``WINDOW`` bytes."""
        pair = data[:, :-1].astype(np.int64) * 256 + data[:, 1:]
        pooled = []
        for width, table, pairs in zip(WIDTHS, self.filters, self.pairs):
            span = data.shape[1] - width + 1
            response = pairs[0].take(pair[:, :span], axis=0)
            for k in range(1, len(pairs)):
                response += pairs[k].take(pair[:, 2 * k : 2 * k + span], axis=0)
            if width % 2:
                response += table[-1].take(data[:, width - 1 :], axis=0)
            pooled.append(response.max(axis=1))
        return softmax(np.tanh(np.concatenate([*pooled, np.ones((len(data), 1), np.float32)], axis=1)) @ self.layer)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(docs: DataFrame, lang: str = "lang", most: int = EXAMPLES) -> ByteNetwork:
    """A network trained on the labelled rows of ``docs`` (columns doc_id, text and ``lang``)."""
    rows = sorted(labelled_texts(docs, lang, most), key=lambda r: (r.lang, r.text))
    network = ByteNetwork(sorted({r.lang for r in rows}))
    if rows:
        network.fit([r.text.encode() for r in rows], np.array([network.languages.index(r.lang) for r in rows]))
    return network


def identify(df: DataFrame, network: ByteNetwork, text: str = "text", into: str = "language") -> DataFrame:
    """``df`` with a struct column: ``lang`` and its ``score`` from 0 to 1."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if network.languages:
            network.prepare()
        for batch in batches:
            for texts in slices(batch, 1_000_000):
                raw = [x.encode() for x in texts.fill_null("").to_pylist()]
                sizes = np.fromiter(map(len, raw), np.int64, len(raw))
                count = (sizes + WINDOW - 1) // WINDOW
                data = np.frombuffer(b"".join(x.ljust(int(n) * WINDOW, b"\0") for x, n in zip(raw, count)), np.uint8).reshape(-1, WINDOW)
                total = np.zeros((len(raw), max(len(network.languages), 1)))
                owner = np.repeat(np.arange(len(raw)), count)
                filled = (data != 0).sum(axis=1)
                for i in range(0, len(data) if network.languages else 0, 256):
                    np.add.at(total, owner[i : i + 256], network.windows(data[i : i + 256]) * filled[i : i + 256, None])
                best = total.argmax(axis=1)
                score = total[np.arange(len(raw)), best] / np.maximum(total.sum(axis=1), 1e-9)
                names = pa.array(network.languages or [UNKNOWN]).take(pa.array(best))
                yield pa.StructArray.from_arrays([names, pa.array(score)], ["lang", "score"])

    found = arrow_udf(run, "lang string, score double")(F.col(text))
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return small_batches(df).withColumn(into, found).withColumn(into, F.when(letters, F.col(into)).otherwise(nothing))
