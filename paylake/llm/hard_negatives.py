"""Mines hard negatives: vectors of another label that score almost as high
against an anchor as a vector of its own label does.

Vectors are laid out along a Hilbert curve through all their dimensions and written
as Parquet rows of 2048 neighbours each, beside the smallest and largest value of
every dimension in that block. From these ranges follows, by interval arithmetic,
the least and the greatest score that an anchor can have in a block. Only blocks
whose range meets a score window of the anchor are read for it.

Windows of scores are closed in twice: what an anchor's own block holds gives a
floor for its positives, and the positives found give the windows of its negatives.
Anchors travel in groups of up to 512, so a pair of a group and a block is one
matrix product, and no pair of vectors ever is a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.storage import materialise
from paylake.operators.ranking import global_rank

BLOCK = 2048  # vectors of a block
GROUP = 512  # anchors that are scored together
ZONES = 256  # blocks whose ranges are looked at together
CURVE_BITS = 4  # steps of the curve along each dimension: 2^4
LARGEST = 1 << 22  # whole-number components are held within this size, so that scores fit a long number

_VECTOR = "struct<vec_id:long,label:long,anchor:boolean,vector:array<int>>"
_ANCHOR = "block long, vec_id long, label long, vector array<int>, low long, high long, targets array<long>"
_FOUND = "anchor_id long, target long, vec_id long, score long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of every row of ``cells`` (whole numbers
    below 2^bits), as big-endian bytes that sort in the order of the curve.

    Works on whole columns: for each bit, from the highest, every dimension
    mirrors or swaps the lower bits of the first; a Gray code of the result, read
    bit by bit across the dimensions, is the position."""
    x = cells.astype(np.int64).T.copy()
    for shift in range(bits - 1, 0, -1):
        lower = (1 << shift) - 1
        for row in x:
            upper = (row >> shift) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ row) & lower)
            x[0] ^= np.where(upper, lower, swap)
            row ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> shift) & 1 == 1, (1 << shift) - 1, 0)
    x ^= flip
    digits = (x[None] >> np.arange(bits - 1, -1, -1)[:, None, None]) & 1
    return np.packbits(digits.reshape(-1, x.shape[1]).astype(np.uint8), axis=0).T


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact whole-number products of the rows of ``a`` and ``b``."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def score_ranges(anchors: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score each anchor can have in each block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(up, lowest) + products(down, highest), products(up, highest) + products(down, lowest)


def _best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` allowed places by score, then by id."""
    at = np.flatnonzero(allowed)
    if len(at) > n:
        at = at[scores[at] >= np.partition(scores[at], len(at) - n)[len(at) - n]]
    return at[np.lexsort((ids[at], -scores[at]))[:n]]


def _matrix(values: pa.Array, rows: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def curve_blocks(vectors: DataFrame) -> DataFrame:
    """(block, vec_id, label, anchor, vector, lowest, highest): neighbours on the
    curve, with the range of each dimension. ``vectors`` has equally long arrays."""
    size = vectors.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0] or 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["vector"], batch.num_rows).astype(np.int64)
                cells = (x + size) * (1 << CURVE_BITS) // (2 * size + 1)
                keys = hilbert_keys(cells, CURVE_BITS) if x.shape[1] else np.zeros((len(x), 1), np.uint8)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([k.tobytes() for k in keys], pa.binary())], [*batch.schema.names, "curve"])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_matrix(r.field("vector"), len(r)) for r in (v.values for v in batch["rows"])]
            low, high = (pa.array([getattr(x, f)(0) for x in found], pa.list_(pa.int32())) for f in ("min", "max"))
            yield pa.RecordBatch.from_arrays([batch["block"], batch["rows"], low, high], ["block", "rows", "lowest", "highest"])

    placed = vectors.select("vec_id", "label", "anchor", "vector").mapInArrow(
        place, "vec_id long, label long, anchor boolean, vector array<int>, curve binary"
    )
    ranked = global_rank(placed, [F.col("curve"), F.col("vec_id")], "place").withColumn("block", F.floor((F.col("place") - 1) / BLOCK))
    gathered = ranked.groupBy("block").agg(F.collect_list(F.struct("vec_id", "label", "anchor", "vector")).alias("rows"))
    return materialise(gathered.mapInArrow(ranges, f"block long, rows array<{_VECTOR}>, lowest array<int>, highest array<int>"), "blocks")


def _first_look(blocks: DataFrame, positives: int) -> DataFrame:
    """The anchors, with the score their own block already offers for the last of
    their positives as the low end of their window."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch["block"].to_pylist(), (v.values for v in batch["rows"]), strict=True):
                label, anchor = rows.field("label").to_numpy(), np.flatnonzero(rows.field("anchor").to_numpy(zero_copy_only=False))
                x = _matrix(rows.field("vector"), len(rows))
                low = np.full(len(anchor), np.iinfo(np.int64).min)
                for start in range(0, len(anchor), GROUP):
                    for k, (i, scores) in enumerate(zip(anchor[start:], products(x[anchor[start : start + GROUP]], x), strict=False), start):
                        same = scores[(label == label[i]) & (np.arange(len(x)) != i)]
                        if len(same) >= positives:
                            low[k] = np.partition(same, -positives)[-positives]
                own = rows.take(pa.array(anchor))
                high = np.full(len(anchor), np.iinfo(np.int64).max)
                targets = pa.array([[]] * len(anchor), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(anchor), pa.int64()), own.field("vec_id"), own.field("label"), own.field("vector"), pa.array(low), pa.array(high), targets],
                    ["block", "vec_id", "label", "vector", "low", "high", "targets"],
                )

    return blocks.select("block", "rows").mapInArrow(look, _ANCHOR)


def blocks_to_read(groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """(group, block) where the score window of some anchor of the group meets
    the range of scores that the block can give it."""
    slots = -(-blocks.count() // ZONES)
    zones = blocks.groupBy(F.floor(F.col("block") / ZONES).alias("slot")).agg(F.collect_list(F.struct("block", "lowest", "highest")).alias("zones"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, anchors, zones in zip(batch["group"], batch["anchors"], batch["zones"], strict=True):
                a, z = anchors.values, zones.values
                least, most = score_ranges(_matrix(a.field("vector"), len(a)), _matrix(z.field("lowest"), len(z)), _matrix(z.field("highest"), len(z)))
                low, high = (a.field(c).to_numpy()[:, None] for c in ("low", "high"))
                wanted = z.field("block").filter(pa.array(((most >= low) & (least <= high)).any(0)))
                yield pa.RecordBatch.from_arrays([pa.array([group.as_py()] * len(wanted), pa.int64()), wanted], ["group", "block"])

    each = groups.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(slots - 1, 0)).cast("long"))))
    return each.join(zones, "slot").select("group", "anchors", "zones").mapInArrow(choose, "group long, block long")


def _search(anchors: DataFrame, blocks: DataFrame, n: int, percent: int) -> DataFrame:
    """(anchor_id, target, vec_id, score): the first ``n`` rows of the anchor's own
    label; or, for an anchor with targets, of other labels for each target, with
    scores from ``percent`` of the target up to the target."""
    ranked = global_rank(anchors, [F.col("block"), F.col("vec_id")], "place")  # neighbours on the curve want the same blocks
    groups = ranked.groupBy(F.floor((F.col("place") - 1) / GROUP).alias("group")).agg(
        F.collect_list(F.struct("vec_id", "label", "vector", "low", "high", "targets")).alias("anchors")
    )
    groups = materialise(groups, "anchors")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, rows in zip(batch["anchors"], batch["rows"], strict=True):
                a, r = anchors.values, rows.values
                ids, labels = r.field("vec_id").to_numpy(), r.field("label").to_numpy()
                scores = products(_matrix(a.field("vector"), len(a)), _matrix(r.field("vector"), len(r)))
                out: list[tuple[np.ndarray, ...]] = []
                for own, label, low, targets, s in zip(
                    a.field("vec_id").to_numpy(), a.field("label").to_numpy(), a.field("low").to_numpy(), a.field("targets").to_pylist(), scores, strict=True
                ):
                    same = labels == label
                    kept = [(0, _best(s, ids, same & (ids != own) & (s >= low), n))] if not targets else [
                        (t, _best(s, ids, ~same & (100 * s >= percent * t) & (s <= t), n)) for t in targets
                    ]
                    out += [(np.full(len(at), own), np.full(len(at), t), ids[at], s[at]) for t, at in kept if len(at)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["anchor_id", "target", "vec_id", "score"])

    pairs = blocks_to_read(groups, blocks)
    read = pairs.join(groups, "group").join(blocks.select("block", "rows"), "block")
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id")
    found = read.select("anchors", "rows").mapInArrow(score, _FOUND)
    return materialise(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n), "found")


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a condition on its
    columns. Components count as floor(scale * x), and a score is the product of
    two such vectors; ties go to the smaller vec_id. The positives of an anchor are
    the first rows of its label; for each, the first rows of other labels follow
    that score from ``percent`` per cent of the positive up to as much as it.
    An anchor without positives, or a positive without negatives, has no row.

    Rows take no part without a vec_id, a label or an embedding, or with a null or
    non-finite component. Of rows with one vec_id, the smallest label and vector
    counts. Shorter vectors are filled up with zeros; components beyond 2^22 after
    scaling count as 2^22. Other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("row")
    )
    rows = materialise(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    width = F.lit(rows.agg(F.max(F.size("vector"))).first()[0] or 1)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), (width - F.size("vector")).cast("int"))))

    blocks = curve_blocks(rows)
    looked = materialise(_first_look(blocks, positives), "looked")
    near = _search(looked, blocks, positives, percent).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("targets"))
    least, most = F.array_min("targets"), F.array_max("targets")
    windows = looked.select("block", "vec_id", "label", "vector").join(scores, "vec_id").select(
        "block", "vec_id", "label", "vector", F.floor(least * percent / 100).alias("low"), most.alias("high"), "targets"
    )
    far = _search(windows, blocks, negatives, percent).select(
        "anchor_id", F.col("target").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return near.join(far, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
