"""Packs tokenised documents into training sequences of a fixed length.

Pieces that fill a sequence stand alone. Every other piece goes where the sum
of squares of the counts of open sequences per remaining gap becomes smallest,
which keeps gaps of all sizes in store so that later pieces find an exact fit.
Sequences still open at the end are emptied once and filled anew, largest piece
first.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.storage import materialise

END_OF_TEXT = 2
GROUP_PIECES = 1 << 16  # pieces packed together in one task; groups of this size waste well under 1%

# How the byte-level vocabulary splits a text before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_encoder(ranks: bytes, marks: dict[str, int] | None = None) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian 32-bit numbers.

    ``ranks`` is the content of a rank file. ``marks`` are pieces of text that
    the vocabulary keeps whole, and their ids.
    """
    import tiktoken

    marks = marks or {}
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    pieces = tiktoken.Encoding("pieces", pat_str=WORD_PATTERN, mergeable_ranks=merges, special_tokens=marks)

    def encode(text: str) -> bytes:
        marked = any(mark in text for mark in marks)
        return array("I", pieces.encode(text, allowed_special="all") if marked else pieces.encode_ordinary(text)).tobytes()

    return encode


def token_pieces(docs: DataFrame, capacity: int, tokenizer_dir: str, keep_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of every document: its
    token ids and the end mark, cut into pieces of ``capacity`` where longer.
    What remains over is the first piece."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), "rb") as f:
        marks = {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(ranks.value, marks)
        for batch in batches:
            row, piece, start, length, crc, kept = [], [], [], [], [], []
            for i, text in enumerate(batch["text"]):
                ids = encoder(text.as_py() or "") + end
                n = len(ids) // 4
                at = 0
                for k, to in enumerate(range((n - 1) % capacity + 1, n + 1, capacity)):
                    part = ids[4 * at : 4 * to]
                    row.append(i)
                    piece.append(k)
                    start.append(at)
                    length.append(to - at)
                    crc.append(zlib.crc32(part))
                    if keep_ids:
                        kept.append(part)
                    at = to
            columns = [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32())]
            columns += [pa.array(c, pa.int64()) for c in (start, length, crc)] + [pa.array(kept, pa.binary())] * keep_ids
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every length the number of its sequence, from 0, and its place there."""
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    gaps: list[int] = []  # of every sequence
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]  # open sequences by gap
    counts = np.zeros(capacity + 1, np.int64)

    def put(i: int, gap: int) -> None:
        if gap == capacity:
            s = len(gaps)
            gaps.append(capacity)
        else:
            s = waiting[gap].pop()
            counts[gap] -= 1
        sequence[i], offset[i] = s, capacity - gap
        gaps[s] = left = gap - int(lengths[i])
        if left:
            waiting[left].append(s)
            counts[left] += 1

    by_size = np.argsort(-lengths, kind="stable").tolist()  # small pieces are left to fill what large ones leave
    for i in by_size:
        n = int(lengths[i])
        # The change of the sum of squares, halved, for a gap from n on: one sequence fewer there, one more at what is left.
        now = counts[n:capacity]
        change = np.where(now > 0, counts[: capacity - n] - now + 1.0, np.inf)
        if n < capacity and now[0]:
            change[0] = 0.5 - now[0]
        best = int(change.argmin()) if n < capacity else 0
        put(i, n + best if n < capacity and change[best] <= counts[capacity - n] + 0.5 else capacity)

    # Refill what stayed open, largest piece first and into the tightest gap.
    still_open = np.array(gaps)[sequence] > 0 if gaps else np.zeros(0, bool)
    again = np.flatnonzero(still_open)
    closed = np.unique(sequence[~still_open])
    sequence[~still_open] = np.searchsorted(closed, sequence[~still_open])
    gaps[:] = [0] * len(closed)
    waiting = [[] for _ in range(capacity + 1)]
    counts[:] = 0
    for i in again[np.argsort(-lengths[again], kind="stable")].tolist():
        fits = counts[lengths[i] : capacity] > 0
        best = int(fits.argmax()) if len(fits) else 0
        put(i, int(lengths[i]) + best if len(fits) and fits[best] else capacity)
    return sequence, offset


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Places every piece of every document in a sequence of at most
    ``capacity`` tokens: the columns of ``token_pieces`` and ``sequence_id``
    (any number) and ``offset``.

    A null text counts as empty, and an empty one is its end mark alone. Rows
    that repeat a ``doc_id`` are packed each. Other columns are ignored.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    pieces = materialise(token_pieces(docs, capacity, tokenizer_dir or os.environ["TOKENIZER_DIR"], keep_ids), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        sequence, offset = pack_lengths(table["length"].to_numpy(), capacity)
        table = table.drop_columns("part").append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32)))
        yield from table.append_column("offset", pa.array(offset)).to_batches()

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("part", F.floor(F.rand(17) * groups))
    return dealt.groupBy("part").applyInArrow(pack, schema + ", sequence_id long, offset long")
