"""A bitmap of fixed size that tells a second scan which rows are wanted.

It may let other rows through, never hold a wanted one back, so an exact join or
comparison follows. With very many keys it lets everything through.
"""

from __future__ import annotations

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 24  # 2 MB on the driver and on every executor


def mark_keys(keys: DataFrame, column: str) -> Broadcast[np.ndarray]:
    """The bitmap of a column of whole numbers."""
    slots = keys.select(F.pmod(F.col(column).cast("long"), F.lit(1 << FILTER_BITS)).alias("slot"))
    words = slots.groupBy(F.shiftright("slot", 5).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 32 as int)))").alias("bits"))
    bitmap = np.zeros(1 << (FILTER_BITS - 5), np.int64)
    for word, bits in words.collect():
        bitmap[word] = bits
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def marked(bitmap: np.ndarray, keys: np.ndarray | int) -> np.ndarray | bool:
    """Whether the bitmap holds each key."""
    slot = keys & ((1 << FILTER_BITS) - 1)
    return (bitmap[slot >> 5] >> (slot & 31)) & 1 == 1
