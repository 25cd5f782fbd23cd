"""Identifies the language of texts with a small convolutional network on bytes.

Filters of several widths slide over windows of 256 bytes, each window keeps the
strongest response of every filter, and a softmax layer turns these into one
probability per language. The network is trained in numpy on a bounded sample of
labelled texts; every window of every text is then scored.

The input of a filter is one byte of 256 at each place, so a filter is a table of
256 weights per place. For speed the tables of two neighbouring places are joined
into one table over byte pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 4, 6)
FILTERS = 16  # of each width
SAMPLE = 384  # training texts of each language
SPOTS = 4  # windows taken from each of them, spread over the whole text
STEPS = 300
BATCH = 128
GROUP = 64  # windows scored at once: their responses fit the processor's cache
UNKNOWN = "und"


class Network(NamedTuple):
    """``filters`` has one (width, 256, FILTERS) table per width; ``bias`` and
    ``dense`` belong to the pooled responses and the softmax layer."""

    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray


def windows_of(data: bytes) -> np.ndarray:
    """A text as rows of WINDOW bytes; the last one is filled up with zeros."""
    n = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(n * WINDOW, b"\0"), np.uint8).reshape(n, WINDOW)


def _pair_tables(filters: list[np.ndarray]) -> list[list[np.ndarray]]:
    return [[(t[k][:, None] + t[k + 1][None]).reshape(65536, -1) for k in range(0, len(t), 2)] for t in filters]


def responses(windows: np.ndarray, pairs: list[list[np.ndarray]]) -> Iterator[np.ndarray]:
    """For each width, the response of its filters at every place of every window."""
    code = windows[:, :-1].astype(np.intp) << 8 | windows[:, 1:]
    for tables in pairs:
        n = WINDOW - 2 * len(tables) + 1
        found = tables[0].take(code[:, :n], axis=0)
        for k, table in enumerate(tables[1:], 1):
            found += table.take(code[:, 2 * k : 2 * k + n], axis=0)
        yield found


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def probabilities(windows: np.ndarray, net: Network, pairs: list[list[np.ndarray]]) -> np.ndarray:
    """One row of language probabilities per window."""
    pooled = np.concatenate([r.max(1) for r in responses(windows, pairs)], 1)
    return _softmax(np.maximum(pooled + net.bias, 0) @ net.dense + net.offset)


def train(windows: np.ndarray, labels: np.ndarray, languages: int) -> Network:
    """Fits the network by stochastic gradient steps (Adam) on the log loss.

    Half of the windows of every step are cut short, as short texts are."""
    rng = np.random.default_rng(1)
    total = FILTERS * len(WIDTHS)
    filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    net = Network(filters, np.zeros(total, np.float32), rng.normal(0, 0.1, (total, languages)).astype(np.float32), np.zeros(languages, np.float32))
    weights = [*net.filters, net.bias, net.dense, net.offset]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    column = np.arange(FILTERS)
    for step in range(1, STEPS + 1):
        chosen = rng.integers(0, len(windows), BATCH)
        x = windows[chosen].copy()
        for row in x[: BATCH // 2]:
            row[rng.integers(8, WINDOW) :] = 0
        pooled, places = [], []
        for found in responses(x, _pair_tables(net.filters)):
            places.append(found.argmax(1))
            pooled.append(np.take_along_axis(found, places[-1][:, None], 1)[:, 0])
        hidden = np.maximum(np.concatenate(pooled, 1) + net.bias, 0)
        error = _softmax(hidden @ net.dense + net.offset)
        error[np.arange(BATCH), labels[chosen]] -= 1
        error /= BATCH
        back = (error @ net.dense.T) * (hidden > 0)
        slopes = []
        for k, width in enumerate(WIDTHS):  # only the strongest place of a window learns
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            for j in range(width):
                seen = np.take_along_axis(x, places[k] + j, 1).astype(np.intp) * FILTERS + column
                slopes.append(np.bincount(seen.ravel(), own.ravel(), 256 * FILTERS).reshape(256, FILTERS))
        split = np.split(np.array(slopes), np.cumsum(WIDTHS)[:-1])
        rate = 0.02 * (1 - step / (STEPS + 1))
        for w, g, m, v in zip(weights, [*split, back.sum(0), hidden.T @ error, error.sum(0)], first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def _training_windows(docs: DataFrame, training: Column, sample: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Windows of at most ``sample`` texts of each language, and their languages.
    The ids of so few texts are broadcast, so that no text is shuffled."""
    known = docs.where(training & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    draw = Window.partitionBy("lang").orderBy("draw", "doc_id")
    chosen = (
        known.select("lang", "doc_id", F.xxhash64("doc_id").alias("draw"))
        .withColumn("place", F.row_number().over(draw)).where(F.col("place") <= sample).select("lang", "doc_id").distinct()
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found = [], []
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                rows = windows_of(text.as_py().encode("utf-8", "surrogatepass"))
                for k in sorted({len(rows) * s // SPOTS for s in range(SPOTS)}):
                    langs.append(lang.as_py())
                    found.append(rows[k].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary())], ["lang", "bytes"])

    rows = known.join(F.broadcast(chosen), ["lang", "doc_id"], "left_semi").select("lang", "text").mapInArrow(cut, "lang string, bytes binary").collect()
    rows.sort()
    languages = sorted({r[0] for r in rows})
    windows = np.frombuffer(b"".join(bytes(r[1]) for r in rows), np.uint8).reshape(-1, WINDOW)
    return windows, np.searchsorted(languages, [r[0] for r in rows]) if rows else np.empty(0, int), languages


def identify_language(docs: DataFrame, training: Column, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``.

    Learns from ``text`` and ``lang`` of the rows that ``training`` picks, at most
    ``sample`` of each language, drawn by a hash of ``doc_id``. A prediction reads
    ``text`` alone: all its windows vote with their probabilities, weighted by
    their length, and ``score`` is the mean of the winner.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text if no labelled one is left to learn from. Of equally likely languages the
    first by name wins. Repeated rows are each returned; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    windows, labels, languages = _training_windows(docs, training, sample)
    net = train(windows, labels, len(languages)) if languages else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pair_tables(net.filters) if net else []
        for batch in batches:
            votes = np.zeros((batch.num_rows, max(1, len(languages))))
            for i, text in enumerate(batch["text"] if net else []):
                if text.is_valid:
                    data = text.as_py().encode("utf-8", "surrogatepass")
                    rows = windows_of(data)
                    for k in range(0, len(rows), GROUP):
                        length = np.clip(len(data) - WINDOW * np.arange(k, min(k + GROUP, len(rows))), 0, WINDOW)
                        votes[i] += length @ probabilities(rows[k : k + GROUP], net, pairs) / len(data)
            best = votes.argmax(1)
            score = np.minimum(votes[np.arange(len(votes)), best], 1.0)
            names = [languages[b] if s > 0 else UNKNOWN for b, s in zip(best, score, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.select("doc_id", lettered.alias("text")).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
