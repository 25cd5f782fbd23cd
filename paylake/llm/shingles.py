"""Word shingles of whole texts as 64-bit hashes, a batch of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BATCH_ROWS = 256  # texts whose results are held at once
SLICE_BYTES = 1 << 20  # texts are hashed in slices of about this size, to bound memory
_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most BATCH_ROWS, so that a task holds the
    results of few texts however large the batches are that it is given."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def _numbers(n: int, seed: int) -> np.ndarray:
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed)) * np.uint64(_BASE))


_fold = np.arange(256, dtype=np.uint8)
_fold[65:91] += 32  # A-Z to a-z, and no other letters
_BYTE_CODE = _numbers(256, 1 << 20)[_fold]
_IN_WORD = np.ones(256, np.int8)
_IN_WORD[list(_SPACES)] = 0
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        _powers[:] = [
            np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)]) for b in (_BASE, pow(_BASE, -1, 1 << 64))
        ]
    return _powers


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in UTF-8 bytes, A-Z lower-cased. A word is
    a run of bytes other than space, tab and the line and page breaks."""
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[: len(data)], out=total[1:])
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=np.int8(0), append=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    return starts, mix((total[ends] - total[starts]) * down[starts])


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """For every text its distinct shingles of ``width`` words, sorted.

    A text with fewer words gives its whole word sequence as one shingle; one
    without words, or a null, gives an empty array.
    """
    factors = _numbers(width, 1 << 24) | np.uint64(1)
    group: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        group.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(group[-1]) + 1
        if size < SLICE_BYTES and i + 1 < len(texts):
            continue
        starts, words = word_hashes(np.frombuffer(b"\n".join(group), np.uint8))
        begins = np.cumsum([0, *(len(t) + 1 for t in group)])
        at = np.searchsorted(starts, begins)
        n = max(0, len(words) - width + 1)
        rows = np.full(n, width, np.uint64)
        for k in range(width):
            rows += words[k : k + n] * factors[k]
        rows = mix(rows)
        for a, b in zip(at[:-1], at[1:], strict=True):
            if b - a >= width:
                found = np.sort(rows[a : b - width + 1])
                yield found[np.r_[True, found[1:] != found[:-1]]]
            elif b > a:
                yield mix(np.array([np.uint64(b - a) + (words[a:b] * factors[: b - a]).sum(dtype=np.uint64)], np.uint64))
            else:
                yield np.empty(0, np.uint64)
        group, size = [], 0
