"""Removes passages that repeat across a corpus, found as runs of three lines.

Every sentence counts as a line of its own, so that a passage is found however its
sentences are spread over lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.rowfilter import mark_keys, marked
from paylake.llm.storage import materialise

RUN = 3
SHORT_SENTENCE = 24  # bytes; a shorter sentence stays with the next of its line, as "No." alone says little
_SENTENCE_END = re.compile("(?:[.!?]|…)+[\"')]*[ \\t]+|(?:。|！|？)+|।[ \\t]*|؟[ \\t]*".encode())


def _split(line: bytes) -> list[bytes]:
    """A line as its sentences, which joined give the line again. Whether a part
    ends at a sentence depends on that sentence alone, not on what stands before it."""
    parts, start, last = [], 0, 0
    for end in _SENTENCE_END.finditer(line):
        if end.end() - last >= SHORT_SENTENCE:
            parts.append(line[start : end.end()])
            start = end.end()
        last = end.end()
    return [*parts, line[start:]] if start < len(line) or not line else parts


def _runs(docs: DataFrame) -> DataFrame:
    """(doc_id, key, a, b, at, n): every overlapping run of lines, as a 128-bit
    hash, the number of its first line and how many it covers.

    Blank lines don't count. A text of fewer lines is one run as a whole.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, sizes, hashes = [], [], [], []
            for i, text in enumerate(batch["text"].cast(pa.binary())):
                lines = [x for line in (text.as_py() or b"").split(b"\n") for part in _split(line) if (x := part.strip(b" "))]
                for k in range(max(len(lines) - RUN + 1, min(len(lines), 1))):
                    run = lines[k : k + RUN]
                    rows.append(i)
                    starts.append(k)
                    sizes.append(len(run))
                    hashes.append(blake2b(b"\n".join(run), digest_size=16).digest())
            a, b = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T
            of = batch.select(["doc_id", "key"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*of.columns, pa.array(a), pa.array(b), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32())], ["doc_id", "key", "a", "b", "at", "n"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(hashed, f"doc_id {kind}, key long, a long, b long, at int, n int")


def _cut(text: bytes, gone: set[int]) -> bytes:
    """``text`` without the sentences numbered in ``gone``."""
    kept, number = [], 0
    for line in text.split(b"\n"):
        left, touched = [], False
        for part in _split(line):
            filled = bool(part.strip(b" "))
            if filled and number in gone:
                touched = True
            else:
                left.append(part)
            number += filled
        if not touched or b"".join(left).strip(b" "):
            kept.append(b"".join(left))
    return b"\n".join(kept)


def _meeting(runs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The runs that may be repeated ones: few others reach the shuffle of the exact join."""
    bitmap = mark_keys(repeated, "a")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(bitmap.value, batch["a"].to_numpy())))

    return runs.mapInArrow(keep, runs.schema)


def _without(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines numbered in ``removed`` taken out of ``text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            texts = [_cut(text, set(removed)) if removed else text for text, removed in zip(texts, batch["removed"].to_pylist(), strict=True)]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()).cast(batch["text"].type))

    return docs.mapInArrow(cut, docs.schema)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Keeps the first occurrence of every run of three lines in the corpus and
    removes the lines that later ones cover. Each sentence of a line counts as one.

    First means the smallest ``doc_id``, then the earliest line. Whatever is
    removed still stands earlier in the corpus. Lines are compared without outer
    spaces. Returns the columns of ``docs`` with the new ``text``, and
    ``removed_lines``, how many of these went (an input column of that name is replaced).

    A null or blank text stays as it is. Rows that repeat both ``doc_id`` and
    text are one document and get the same result; rows without a ``doc_id``
    come first in the order.
    """
    docs = docs.drop("removed_lines")
    key = F.xxhash64("doc_id", "text", F.length("text"))
    runs = materialise(_runs(docs.select("doc_id", key.alias("key"), "text")), "runs")
    place = F.struct("doc_id", "key", "at")
    # Written before it is joined, as Spark splits a very common run only then; merged, so that no size makes it travel whole.
    first = materialise(runs.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last"), "repeated")
    later = _meeting(runs, first).join(first.hint("merge"), ["a", "b"]).where(place != F.col("first"))
    removed = later.select("key", F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("line")).groupBy("key").agg(F.collect_set("line").alias("removed"))

    rows = docs.select(F.struct("*").alias("doc"), F.col("text"), key.alias("key")).join(removed, "key", "left")
    cut = _without(rows.select("doc", "text", "removed").withColumn("doc", F.col("doc").dropFields("text")) if len(docs.columns) > 1 else rows.select("text", "removed"))
    columns = [F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns]
    return cut.select(*columns, F.coalesce(F.size("removed"), F.lit(0)).alias("removed_lines"))
