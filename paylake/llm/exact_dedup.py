"""Exact de-duplication by polynomial fingerprints.

A fingerprint is the text's bytes read as a polynomial modulo two primes. The
chunks of a text are hashed side by side, as one matrix product, and combined by
shifting each hash by the length that follows it; how a text was cut does not
matter. Equal fingerprints only nominate copies: their texts are then compared
chunk by chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.rowfilter import mark_keys, marked
from paylake.llm.storage import materialise

CHUNK = 4096  # bytes hashed as one row of the matrix; sums stay exact in doubles
COMPARED_BYTES = 1 << 16  # bytes of a text compared at a time
PRIMES = (2147483647, 2147483629)
BASE = 1_000_003


def combine(left: int, right: int, right_length: int, prime: int) -> int:
    """The fingerprint of two joined byte strings from theirs."""
    return (left * pow(BASE, right_length, prime) + right) % prime


def fingerprint(data: bytes, primes: Sequence[int] = PRIMES) -> tuple[int, ...]:
    """The byte string's value as a polynomial, modulo every prime."""
    lead = -len(data) % CHUNK  # zeros in front do not change the value
    chunks = np.frombuffer(bytes(lead) + data, np.uint8).reshape(-1, CHUNK).astype(np.float64)
    found = []
    for prime in primes:
        values = (chunks @ _powers(prime)).astype(np.int64) % prime
        total = 0
        for value in values.tolist():
            total = combine(total, value, CHUNK, prime)
        found.append(total)
    return tuple(found)


_tables: dict[int, np.ndarray] = {}


def _powers(prime: int) -> np.ndarray:
    if prime not in _tables:
        _tables[prime] = np.array([pow(BASE, k, prime) for k in range(CHUNK - 1, -1, -1)], np.float64)
    return _tables[prime]


def _normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()  # on bytes: A-Z only


def _key(data: bytes, primes: Sequence[int]) -> int:
    first, second = fingerprint(data, primes)
    return first << 31 | second


def _different(docs: DataFrame, copies: DataFrame, primes: Sequence[int]) -> DataFrame:
    """The fingerprints (and lengths) that texts of different content share.

    Each chunk's smallest and largest content are kept, first within a task and
    then over all: of a large group, one chunk a task is shuffled.
    """
    bitmap = mark_keys(copies, "print")

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["print", "bytes", "chunk", "content"]
        for batch in batches:
            rows: list[tuple] = []
            for text in batch["text"]:
                data = _normalised(text.as_py())
                key = _key(data, primes)
                if marked(bitmap.value, key):
                    rows += [(key, len(data), k, data[k : k + COMPARED_BYTES]) for k in range(0, len(data), COMPARED_BYTES)]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    content = docs.select("text").mapInArrow(chunks, "print long, bytes long, chunk long, content binary")
    ends = content.groupBy("print", "bytes", "chunk").agg(F.min("content").alias("low"), F.max("content").alias("high"))
    return ends.where("low != high").select("print", "bytes").distinct()


def exact_copies(docs: DataFrame, primes: Sequence[int] = PRIMES) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every document.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of equal texts the largest ``doc_id`` is kept, and ``keep_id`` names it.
    Rows that repeat the same ``doc_id`` and text count each and share one
    decision. A row without a ``doc_id`` is kept only if its whole group has
    none. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_normalised(t.as_py()) for t in batch["text"]]
            columns = [
                batch["doc_id"],
                pa.array([_key(t, primes) for t in texts], pa.int64()),
                pa.array([len(t) for t in texts], pa.int64()),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "print", "bytes", "text_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = materialise(
        docs.select("doc_id", "text").mapInArrow(prints, f"doc_id {kind}, print long, bytes long, text_sha256 string"), "prints"
    )
    copies = rows.groupBy("print", "bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    mixed = materialise(_different(docs, copies, primes), "mixed").withColumn("mixed", F.lit(True))

    # Where a fingerprint stands for several texts, the digest tells them apart.
    rows = rows.join(mixed, ["print", "bytes"], "left").withColumn("apart", F.when(F.col("mixed"), F.col("text_sha256")).otherwise("")).drop("mixed")
    key = ["print", "bytes", "apart"]
    groups = rows.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, key).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
