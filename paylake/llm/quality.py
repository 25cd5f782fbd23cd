"""Scores text quality from document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics. Every
partition sums its part of the normal equations, so all labelled rows take part
and only the sums, whose size is fixed, reach the driver. Scores are calibrated
by isotonic regression on rows that the scoring model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.storage import materialise

FEATURES = 256
FOLDS = 4
PENALTY = 1.0
BINS = 512  # scores are calibrated on a grid of so many steps

_CLASSES = [  # byte classes whose shares of the text are statistics
    range(97, 123), range(65, 91), range(48, 58), b" ", b"\n", b".", b",", b"!?", b"|", b"#$%&*@^~", b"<>{}[]()/\\=+_", b"-'\":;", range(128, 256),
]
_CLASS_OF = np.zeros((256, len(_CLASSES)))
for _i, _bytes in enumerate(_CLASSES):
    _CLASS_OF[list(_bytes), _i] = 1


def statistics(text: str | None) -> np.ndarray:
    """Shape of a whole text: shares of kinds of characters, lengths of words
    and lines, and how much of it repeats. All zero for an empty text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return np.zeros(len(_CLASSES) + 6)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASS_OF / len(data)
    lines = data.split(b"\n")
    rest = [
        np.log1p(len(words)), len(data) / len(words), len(set(words)) / len(words) ** 0.9,
        np.log1p(len(words) / len(lines)), len(set(lines)) / len(lines), 1.0,
    ]
    return np.concatenate([np.sqrt(shares), rest])


def _projection(inputs: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    return rng.normal(size=(inputs, FEATURES)) / np.sqrt(inputs), rng.uniform(0, 2 * np.pi, FEATURES)


def _features(stats: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    directions, shift = _projection(stats.shape[1])
    z = np.clip((stats - mean) / scale, -8, 8)
    return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(z @ directions + shift), np.ones(len(z))])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["stats"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Adds arrays of one shape over all tasks, piece by piece on the executors."""

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(v.as_py()) for batch in batches for v in batch["sums"])
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["piece", "sums"])

    total = np.zeros(shape)
    for piece, sums in parts.groupBy("piece").applyInArrow(add, "piece int, sums binary").collect():
        total[piece] = np.frombuffer(sums).reshape(shape[1:])
    return total


def _isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The closest never-falling sequence, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for v, w in zip(value, weight, strict=True):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools.pop()
            pools.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.concatenate([np.full(int(n), v) for v, _, n in pools])


def score_quality(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """(doc_id, score) for every document: how likely its ``quality`` label is 1.

    ``labels`` has doc_id and quality; ``training`` picks the rows of it to
    learn from, all of which are used. Null labels are ignored, and of repeated
    ones the smaller counts. Without any usable label every score is 0.5. The
    score depends on ``text`` alone; null and empty texts score alike.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = materialise(docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, stats array<double>"), "statistics")
    known = labels.where(training & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")
    seen = materialise(rows.join(known, "doc_id").select("stats", "label", fold.alias("fold")), "training")

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            if len(x):
                sums = np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)])
                yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([sums.tobytes()], pa.binary())], ["piece", "sums"])

    inputs = len(_CLASSES) + 6
    sums = _summed(seen.mapInArrow(moments, "piece int, sums binary"), (1, 1 + 2 * inputs))[0]
    n = max(sums[0], 1.0)
    mean = sums[1 : inputs + 1] / n
    scale = np.sqrt(np.maximum(sums[inputs + 1 :] / n - mean**2, 0)) + 1e-3
    size = FEATURES + 1

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            if batch.num_rows:
                z, label, fold = _features(_matrix(batch), mean, scale), batch["label"].to_numpy(), batch["fold"].to_numpy()
                for k in range(FOLDS):
                    own = z[fold == k]
                    total[k] += own.T @ np.column_stack([own, label[fold == k]])
        sums = pa.array([t.tobytes() for t in total], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(range(FOLDS), pa.int32()), sums], ["piece", "sums"])

    parts = _summed(seen.mapInArrow(equations, "piece int, sums binary"), (FOLDS, size, size + 1))

    def solve(part: np.ndarray) -> np.ndarray:
        return np.linalg.solve(part[:, :size] + PENALTY * np.eye(size), part[:, size])

    unseen = np.array([solve(parts.sum(0) - part) for part in parts])
    weights = solve(parts.sum(0))

    def grid(scores: np.ndarray) -> np.ndarray:
        return np.clip((scores + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int64)

    def outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BINS))
        for batch in batches:
            if batch.num_rows:
                z = _features(_matrix(batch), mean, scale)
                at = grid((z * unseen[batch["fold"].to_numpy()]).sum(1))
                total += [np.bincount(at, minlength=BINS), np.bincount(at, batch["label"].to_numpy(), BINS)]
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["piece", "sums"])

    count, ones = _summed(seen.mapInArrow(outcomes, "piece int, sums binary"), (1, 2, BINS))[0]
    filled = np.flatnonzero(count)
    if len(filled):
        level = _isotonic((ones / np.maximum(count, 1))[filled], count[filled])
        curve = np.interp(np.arange(BINS), filled, level)
    else:
        curve = np.full(BINS, 0.5)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = curve[grid(_features(_matrix(batch), mean, scale) @ weights)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {kind}, score double")
