"""Language of a text by a small convolutional network on its bytes.

Texts are cut into windows of ``WINDOW`` bytes. Filters of several widths
slide over a window, each keeps its highest response, and a softmax layer
turns these into probabilities. A document's probability is the mean over
all its windows, so the whole text counts. The network is trained in numpy
on a bounded number of labelled texts of each language.

Defined cases: a null text or one without any letter is ``und`` with score
0; so is every text if there is nothing to learn from. A label ``und`` counts
as none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlens.llm.storage import small_batches, stored
from weatherlens.llm.words import slices, text_bytes

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 12
#: Training texts of a language, and characters taken from each.
TEXTS, EXCERPT = 600, 1024
#: Training texts of all languages; if there are many, each has fewer texts, but at least one.
ALL_TEXTS = 600_000
#: Probabilities held at a time.
_MOST_ODDS = 1 << 23
UNKNOWN = "und"


@dataclass
class Network:
    """``filters[k][j]`` has the weights of each byte at place ``j`` of a filter of width ``WIDTHS[k]``."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest response of each filter, and where in the window it begins."""
        values, places = [], []
        for table in self.filters:
            length = windows.shape[1] - len(table) + 1
            total = table[0][windows[:, :length]]
            for j in range(1, len(table)):
                total += table[j][windows[:, j:j + length]]
            places.append(total.argmax(axis=1))
            values.append(np.take_along_axis(total, places[-1][:, None], axis=1)[:, 0])
        return np.concatenate(values, axis=1), np.concatenate(places, axis=1)

    def highest(self, windows: np.ndarray) -> np.ndarray:
        """The highest responses alone."""
        values = []
        for table in self.filters:
            length = windows.shape[1] - len(table) + 1
            total = table[0].take(windows[:, :length], axis=0)
            for j in range(1, len(table)):
                total += table[j].take(windows[:, j:j + length], axis=0)
            values.append(total.max(axis=1))
        return np.concatenate(values, axis=1)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def byte_windows(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last of each filled up with blanks, and the text of each."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    first = np.cumsum(counts) - counts
    out = np.full(len(text) * WINDOW, 0x20, np.uint8)
    out[np.repeat(first * WINDOW - offsets[:-1], sizes) + np.arange(offsets[0], offsets[-1])] = raw
    return out.reshape(-1, WINDOW), text


def train(texts: list[str], labels: list[str], epochs: int = 6, seed: int = 11) -> Network:
    """Fit the network with Adam; only the windows' highest responses carry a gradient."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    n = FILTERS * len(WIDTHS)
    net = Network(languages, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                  rng.normal(0, 0.2, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return net
    windows, text = byte_windows(*text_bytes(pa.array(texts)))
    truth = np.searchsorted(languages, labels)[text]
    share = np.bincount(truth, minlength=len(languages)) / len(truth)
    values = [*net.filters, net.weights, net.bias]
    mean, square, steps = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 64)):
            x, y = windows[rows], truth[rows]
            pooled, places = net.pooled(x)
            error = net.probabilities(pooled)
            error[np.arange(len(y)), y] -= 1
            error /= (share[y] * len(languages) * len(y))[:, None]
            back = (error @ net.weights.T) * (pooled > 0)
            gradients = []
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                slope = np.zeros((width, 256, FILTERS), np.float32)
                for j in range(width):
                    read = np.take_along_axis(x, places[:, own] + j, axis=1)
                    np.add.at(slope[j], (read, np.arange(FILTERS)), back[:, own])
                gradients.append(slope)
            gradients += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
            steps += 1
            for v, g, m, s in zip(values, gradients, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= 0.01 * (m / (1 - 0.9**steps)) / (np.sqrt(s / (1 - 0.999**steps)) + 1e-8)
    return net


def training_texts(labelled: DataFrame) -> DataFrame:
    """About ``TEXTS`` excerpts of every language, or fewer of each if there are many.

    ``labelled`` has rows of ``id``, ``text`` and ``lang``.
    """
    rows = labelled.where(f"lang <> '{UNKNOWN}' and text rlike '\\\\p{{L}}'")
    draw = F.xxhash64("id", F.lit("training"))
    counts = stored(rows.groupBy("lang").agg(F.count("*").alias("n"), F.min(draw).alias("least")), "languages")
    most = max(1, min(TEXTS, ALL_TEXTS // max(1, counts.count())))
    every = counts.select("lang", "least", F.ceil(F.col("n") / most).alias("every"))
    start = F.pmod(F.xxhash64("id"), F.greatest(F.length("text") - EXCERPT, F.lit(1))) + 1
    return (rows.join(F.broadcast(every), "lang").where((F.pmod(draw, "every") == 0) | (draw == F.col("least")))
            .select("lang", F.col("text").substr(start.cast("int"), F.lit(EXCERPT)).alias("text")))


def fit(labelled: DataFrame) -> Network:
    """Train on the excerpts of ``labelled`` (id, text, lang)."""
    rows = training_texts(labelled).toPandas().sort_values(["lang", "text"])
    return train(rows["text"].tolist(), rows["lang"].tolist())


def _predict(net: Network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most_rows = max(1, min(1 << 16, _MOST_ODDS // len(net.languages)))
        for batch in batches:
            for part in slices(batch, "text", most_rows=most_rows):
                windows, text = byte_windows(*text_bytes(part.column("text")))
                total = np.zeros((part.num_rows, len(net.languages)))
                for a in range(0, len(windows), 64):
                    odds = net.probabilities(net.highest(windows[a:a + 64]))
                    np.add.at(total, text[a:a + 64], odds)
                total /= np.maximum(np.bincount(text, minlength=part.num_rows), 1)[:, None]
                names = pa.array(net.languages, pa.string()).take(pa.array(total.argmax(axis=1)))
                yield pa.RecordBatch.from_arrays([part.column("row"), names, pa.array(np.minimum(total.max(axis=1), 1))],
                                                 ["row", "lang_pred", "score"])

    return run


def identify(docs: DataFrame, net: Network, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace input columns of these names."""
    rest = [c for c in small_batches(docs).columns if c not in ("lang_pred", "score")]
    row = F.struct(*[F.col(f"`{c}`") for c in rest])
    lettered = F.coalesce(F.col(f"`{text_column}`").rlike(r"\p{L}"), F.lit(False))
    if not net.languages:
        return docs.select(*rest, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(row.alias("row"), F.when(lettered, F.col(f"`{text_column}`")).alias("text"))
    found = rows.mapInArrow(_predict(net), f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")
    lettered = F.coalesce(F.col("row").getField(text_column).rlike(r"\p{L}"), F.lit(False))
    return found.select("row.*", F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(lettered, F.col("score")).otherwise(0.0).alias("score"))
