"""Links near-equal vectors by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, and its hash is
the axis it then lies closest to. Vectors also enter the buckets of their next
best axes, so that a near miss still meets. Within a bucket every pair is
verified, in blocks, by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.components import connected_components
from paylake.llm.storage import materialise

TABLES = 4
AXES = 2  # hashes joined in the key of a bucket
PROBES = AXES + 1  # the closest axes, and each hash's second best
BLOCK = 1024  # vectors compared with as many others in one piece of work


def _hadamard(x: np.ndarray) -> np.ndarray:
    step = 1
    while step < x.shape[-1]:
        y = x.reshape(*x.shape[:-1], -1, 2, step)
        x = np.stack([y[..., 0, :] + y[..., 1, :], y[..., 0, :] - y[..., 1, :]], -2).reshape(x.shape)
        step *= 2
    return x


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """For every vector the keys of its buckets: one row a table, closest first."""
    n, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    signs = np.random.default_rng(size).choice([-1.0, 1.0], (TABLES * AXES, 3, width))
    padded = np.pad(vectors, ((0, 0), (0, width - size)))
    best = np.empty((n, TABLES * AXES, 2), np.int64)
    for r, turn in enumerate(signs):
        x = padded
        for flips in turn:
            x = _hadamard(x * flips)
        top = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
        value = np.take_along_axis(x, top, 1)
        swap = np.abs(value[:, 0]) < np.abs(value[:, 1])
        axis = 2 * top + (value < 0)
        axis[swap] = axis[swap][:, ::-1]
        best[:, r] = axis
    best = best.reshape(n, TABLES, AXES, 2)
    keys = np.empty((n, TABLES, PROBES), np.int64)
    for p in range(PROBES):
        key = np.broadcast_to(np.arange(TABLES) + TABLES * size, (n, TABLES)).copy()
        for a in range(AXES):
            key = key * (2 * width) + best[:, :, a, int(p == a + 1)]
        keys[:, :, p] = key
    return keys


def _unit(batch: pa.RecordBatch, column: str) -> list[np.ndarray | None]:
    found: list[np.ndarray | None] = []
    for v in batch[column]:
        x = None if v.as_py() is None or v.values.null_count else v.values.to_numpy().astype(np.float64)
        with np.errstate(over="ignore", invalid="ignore"):
            norm = np.linalg.norm(x / np.abs(x).max()) * np.abs(x).max() if x is not None and len(x) and np.abs(x).max() > 0 else 0.0
        found.append(x / norm if 0 < norm < np.inf else None)
    return found


def _compare(least: float):
    """Compares the two blocks of a group; a pair that an earlier bucket holds too is counted there."""

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        bucket, one, two = (k.as_py() for k in key)
        block = table["block"].to_numpy()
        unit = np.frombuffer(b"".join(table["unit"].to_pylist())).reshape(len(table), -1)
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
        i, j = np.nonzero(unit[left] @ unit[right].T >= least)
        i, j = left[i], right[j]
        if one == two:
            i, j = i[i < j], j[i < j]
        if not len(i):
            return
        ids, weight = table["rep"].to_numpy(), table["weight"].to_numpy()
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64).reshape(len(table), TABLES, PROBES)
        label = np.arange(len(ids))
        while len(i):
            low = np.minimum(label[i], label[j])
            before = label.copy()
            np.minimum.at(label, i, low)
            np.minimum.at(label, j, low)
            label = label[label]
            if (label == before).all():
                break
        joined = np.flatnonzero(label != np.arange(len(ids)))
        for t in range(TABLES):
            shared = keys[i, t][:, :, None] == keys[j, t][:, None, :]
            here = (keys[i, t] == bucket).any(1)
            earlier = (shared & ((keys[i, t] < bucket) | ~here[:, None])[:, :, None]).any((1, 2))
            i, j, here = i[~earlier], j[~earlier], here[~earlier]
            if here.any() or not len(i):
                break
        links = np.bincount(i, weight[j], len(ids)) + np.bincount(j, weight[i], len(ids))
        linked = np.flatnonzero(links)
        rows = [np.r_[ids[linked], ids[joined]], np.r_[links[linked], np.zeros(len(joined))].astype(np.int64), np.r_[ids[linked], ids[label[joined]]]]
        yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], ["rep", "links", "other"])

    return run


def vector_links(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    Two vectors link when their cosine in double precision is ``least`` or more
    and they share a bucket, which nearly all such pairs do (the tests measure
    it). ``component_id`` is the smallest ``vec_id`` reachable by links, and
    that vector is the one to keep.

    ``vectors`` needs vec_id (a whole number) and embedding. Vectors that are
    null, empty or zero, or hold a null or non-finite component, link with
    nothing, and neither do vectors of different length. Rows that repeat a
    ``vec_id`` return one row and count once, with the smallest embedding.
    """
    rows = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    # Equal vectors stand together: one takes part, with their number as its weight.
    rows = materialise(rows.withColumn("print", F.xxhash64("embedding")), "vectors")
    equal = rows.where("vec_id is not null and embedding is not null").groupBy("print", "embedding").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("weight"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _unit(batch, "embedding")
            for size in {len(u) for u in units if u is not None}:
                at = [k for k, u in enumerate(units) if u is not None and len(u) == size]
                keys = bucket_keys(np.stack([units[k] for k in at]))
                picked = batch.take(pa.array(at))
                values = [picked["rep"], picked["weight"], pa.array([units[k].tobytes() for k in at]), pa.array([k.tobytes() for k in keys])]
                yield pa.RecordBatch.from_arrays([*values, pa.array(list(keys.reshape(len(at), -1)))], ["rep", "weight", "unit", "keys", "buckets"])

    hashed = materialise(equal.select("rep", "weight", "embedding").mapInArrow(hashes, "rep long, weight long, unit binary, keys binary, buckets array<long>"), "hashes")
    places = hashed.select("rep", F.explode(F.array_distinct("buckets")).alias("bucket"))
    blocks = places.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("rep", "bucket"), F.col("blocks")).cast("int")
    dealt = places.join(blocks, "bucket").withColumn("block", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    work = dealt.select("rep", "bucket", "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"))
    found = materialise(
        work.join(hashed.drop("buckets"), "rep").groupBy("bucket", "one", "two").applyInArrow(_compare(least), "rep long, links long, other long"), "links"
    )

    groups = connected_components(found, "rep", "other")
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    valid = hashed.select("rep", "weight").join(counts, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left")
    found = valid.select("rep", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    named = rows.join(equal.select("print", "embedding", "rep"), ["print", "embedding"], "left").join(found, "rep", "left")
    component = F.coalesce("component_id", "vec_id")
    return named.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
