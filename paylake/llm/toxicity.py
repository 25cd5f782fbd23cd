"""Tags toxic spans with a linear-chain conditional random field.

Labels say only whether a document is toxic. Words that occur in toxic documents
far more often than chance allows become the labelled tokens. The field learns
from them what toxic words look like, by the word and by its beginnings, and how
they follow one another. Forward-backward marginals then give the chance of
every word of a text to be toxic.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.shingles import mix, shingle_sets

TRAINING_DOCUMENTS = 4000  # at most so many labelled documents train the model, a quarter of them toxic
TRAINING_CHARACTERS = 20_000  # and none longer than this, which bounds the driver's memory
FEATURE_BITS = 18
CACHED_WORDS = 1 << 18
EVIDENCE = 16.0  # likelihood ratio from which a word counts as labelled
LONE_HIT = 0.25  # what a single toxic word adds to a document's score
SEGMENT = 200  # words to a training sequence
_OUTER = re.compile(r"^\W+|\W+$")


def word_features(word: str) -> list[int]:
    """Numbers of the word itself and of its first three to six letters."""
    word = _OUTER.sub("", word)
    parts = ["=" + word, *(word[:n] for n in (3, 4, 5, 6) if len(word) >= n)]
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) & ((1 << FEATURE_BITS) - 1) for p in parts]


def chain_odds(push: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Odds of the second label for every token, by the forward-backward method.

    ``push`` holds exp(score) of that label against the first for the tokens of
    all sequences, one after another; ``step`` is the 2 x 2 matrix of exp(score)
    of neighbouring labels. All sequences advance together, one token a step.
    """
    if not len(push):
        return push
    order = np.argsort(-lengths, kind="stable")
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(int(lengths.max())), side="right")
    begins = np.r_[0, np.cumsum(active)]
    rank = np.empty(len(lengths), np.int64)
    rank[order] = np.arange(len(lengths))
    time = np.arange(len(push)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = begins[time] + np.repeat(rank, lengths)
    e = np.empty(len(push))
    e[place] = push
    (a, b), (c, d) = step
    ahead = np.empty(len(push))
    odds = np.ones(0)
    for t, n in enumerate(active):
        here = e[begins[t] : begins[t] + n]
        odds = here * (b + d * odds[:n]) / (a + c * odds[:n]) if t else here.copy()
        ahead[begins[t] : begins[t] + n] = odds
    back = np.ones(len(lengths))
    for t in range(len(active) - 2, -1, -1):
        n = active[t + 1]
        following = e[begins[t + 1] : begins[t + 1] + n] * back[:n]
        back[:n] = (c + d * following) / (a + b * following)
        ahead[begins[t] : begins[t] + active[t]] *= back[: active[t]]
    return ahead[place]


def document_score(odds: np.ndarray) -> float:
    """The chance that a text has several toxic words, and a part of the chance
    that it has just one: a lone hit is often a harmless word that looks like one."""
    none = float(np.exp(-np.log1p(odds).sum()))
    one = none * float(odds.sum())
    return min(1.0, max(0.0, 1 - none - one + LONE_HIT * one))


def _evidence(texts: Sequence[np.ndarray], features: Sequence[list[int]], toxic: np.ndarray) -> np.ndarray:
    """Which words are labelled: those with a feature far more frequent in toxic texts."""
    counts = np.zeros((2, 1 << FEATURE_BITS))
    for words, label in zip(texts, toxic, strict=True):
        counts[int(label), list({f for w in np.unique(words) for f in features[w]})] += 1
    rate = toxic.mean()
    clean, bad = counts
    n = np.maximum(clean + bad, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.where(bad > 0, bad * np.log(bad / n / rate), 0) + np.where(clean > 0, clean * np.log(clean / n / (1 - rate)), 0))
    strong = (ratio > EVIDENCE) & (bad > 0.8 * n)
    return np.array([strong[f].any() for f in features])


def without_copies(texts: Sequence[str]) -> np.ndarray:
    """Places of texts that are not mostly the same as an earlier one.

    Copies of one toxic text would make all its harmless words look toxic. Each
    text has eight marks, the least of its five-word shingles in eight orders; one
    mark in common with an earlier text is enough to be left out."""
    seen: set[int] = set()
    kept = []
    for i, found in enumerate(shingle_sets(list(texts), 5)):
        marks = {int(mix(found + np.uint64(k * 0x9E3779B97F4A7C15 % (1 << 64))).min()) for k in range(8)} if len(found) else set()
        if marks and seen.isdisjoint(marks):
            kept.append(i)
        seen |= marks
    return np.array(kept, np.int64)


def train_field(texts: Sequence[str], toxic: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the word features and exp(score) of neighbouring labels."""
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    weights[-1] = -6.0  # bias: toxic words are rare
    if not len(texts) or toxic.all() or not toxic.any():
        return weights, np.ones((2, 2))
    number: dict[str, int] = {}
    split = [np.array([number.setdefault(w, len(number)) for w in t.lower().split()], np.int32) for t in texts]
    lists = [word_features(w) for w in number]
    strong = _evidence(split, lists, toxic)
    width = 6  # a word has up to five features, and the bias
    table = np.full((len(lists), width), 1 << FEATURE_BITS, np.int32)
    used = np.zeros((len(lists), width), np.float32)
    used[:, -1] = 1
    for i, found in enumerate(lists):
        table[i, : len(found)] = found
        used[i, : len(found)] = 1
    tokens = np.concatenate(split)
    wanted = strong[tokens] & np.repeat(toxic, [len(w) for w in split])
    lengths = np.array([min(SEGMENT, len(w) - k) for w in split for k in range(0, len(w), SEGMENT)], np.int64)
    first = np.zeros(len(tokens), bool)
    first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    follows = np.flatnonzero(~first)
    pairs = np.array([[((wanted[follows - 1] == i) & (wanted[follows] == j)).sum() for j in (0, 1)] for i in (0, 1)]) + 1.0
    step = np.log(pairs / pairs.sum(1, keepdims=True))
    grown = np.full(len(weights), 1e-6)
    target = np.bincount(tokens, wanted, len(lists))
    for _ in range(rounds):  # adaptive gradient ascent on the likelihood of the labels
        score = (weights[table] * used).sum(1)
        odds = chain_odds(np.exp(np.clip(score, -30, 30))[tokens], lengths, np.exp(step))
        slope = target - np.bincount(tokens, odds / (1 + odds), len(lists))
        gradient = np.bincount(table.ravel(), (slope[:, None] * used).ravel(), len(weights)) - 0.01 * weights
        grown += gradient**2
        weights += 0.5 * gradient / np.sqrt(grown)
    return weights, np.exp(step)


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column, keep: str = "doc_id") -> DataFrame:
    """(doc_id, score, spans) for every document: how likely it is toxic, and
    the (start, end), in characters, of the words likelier toxic than not.
    ``keep`` names a column to return in place of doc_id: whole rows, as structs.

    ``labels`` has doc_id and toxic; ``training`` picks the rows of it to learn
    from, of which at most TRAINING_DOCUMENTS are used. Null labels are ignored.
    A null, empty or blank text scores 0. The score depends on ``text`` alone.
    """
    usable = labels.where(training & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.where(F.length("text") <= TRAINING_CHARACTERS).select("doc_id", "text")
    usable = usable.orderBy(F.xxhash64("doc_id"), "doc_id")
    part = TRAINING_DOCUMENTS // 4
    sample = usable.where("toxic = 1").limit(part).unionByName(usable.where("toxic = 0").limit(3 * part))  # bounded, so it may be broadcast
    rows = texts.join(F.broadcast(sample), "doc_id").select("text", "toxic").toPandas()
    rows = rows.iloc[without_copies(rows["text"])]
    field = docs.sparkSession.sparkContext.broadcast(train_field(rows["text"].tolist(), rows["toxic"].to_numpy() == 1))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, step = field.value
        *weights, bias = weights.tolist()  # plain numbers: a word has only a few

        class Words(dict):
            def __missing__(self, word: str) -> float:
                if len(self) >= CACHED_WORDS:
                    self.clear()
                score = bias + sum([weights[f] for f in word_features(word)])
                found = self[word] = math.exp(min(30.0, max(-30.0, score)))
                return found

        known = Words().__getitem__
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = (batch["text"] if "text" in batch.schema.names else batch[keep].field("text")).to_pylist()
                pushes = [np.fromiter(map(known, (t or "").lower().split()), float) for t in texts]
                lengths = np.array([len(p) for p in pushes])
                odds = chain_odds(np.concatenate(pushes), lengths, step)
                scores, spans = [], []
                for text, end, n in zip(texts, np.cumsum(lengths), lengths, strict=True):
                    own = odds[end - n : end]
                    scores.append(document_score(own))
                    found = np.flatnonzero(own > 1)
                    if len(found):
                        words = [m.span() for m in re.finditer(r"\S+", text)]
                        spans.append([{"start": words[i][0], "end": words[i][1]} for i in found if i < len(words)])
                    else:
                        spans.append([])
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([batch[keep], pa.array(scores, pa.float64()), pa.array(spans, kind)], [keep, "score", "spans"])

    kind = docs.schema[keep].dataType.simpleString()
    return docs.select(keep, *["text"] * (keep == "doc_id")).mapInArrow(tag, f"{keep} {kind}, score double, spans array<struct<start:int,end:int>>")
