"""The trie of conversation prefixes: where conversations run together, and how
much text is saved by storing shared openings once.

The trie is built by halves. A sequence of turns is cut at half its depth, both
halves are solved in the same way, and the lower half is then hung below the name
of the cut prefix. All sequences, and all halves of one height, are solved at
once: inside a task for pieces of 256 turns, and by the same steps over the pieces
of a longer conversation, so that no task holds a whole conversation. The name of
a prefix is 128 bits mixed from its turns and their places.

Totals go the other way. Every node belongs to its smallest conversation, so each
conversation owns the end of its path. What it shares with others above that
point is the difference of two sums known from the cuts, and is added to all
nodes of its path by one aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.storage import materialise
from paylake.operators.ranking import global_rank

PIECE = 256  # turns solved inside one task
IDS = 4096  # conversation ids joined into one piece of text before they are hashed

_SUMS = ["a", "b", "bytes"]


def _solve_halves(place: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> None:
    """Turns the values of every turn into those of the prefix that it ends.

    ``place`` counts the turns of a piece from 0. Halves of one turn come first;
    each step hangs lower halves below the last turn of their upper half."""
    here = np.arange(len(place))
    half = 1
    while half < PIECE:
        low = np.flatnonzero(place & half)
        cut = here[low] - (place[low] & (half - 1)) - 1
        a[low] ^= a[cut]
        b[low] ^= b[cut]
        size[low] += size[cut]
        half *= 2


def _prefixes(turns: DataFrame, longest: int) -> DataFrame:
    """(conv_id, place, a, b, bytes) of every prefix, from those of every turn."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    pieces = turns.groupBy("conv_id", F.shiftright("place", 8).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("place", *_SUMS))).alias("turns")
    )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, ids = batch["turns"], batch["conv_id"]
            owner = pa.array(np.repeat(np.arange(len(ids)), turns.value_lengths().to_numpy()))
            place, a, b, size = (np.array(turns.flatten().field(k)) for k in range(4))
            _solve_halves(place & (PIECE - 1), a, b, size)
            yield pa.RecordBatch.from_arrays([ids.take(owner), *map(pa.array, (place, a, b, size))], ["conv_id", "place", *_SUMS])

    solved = pieces.select("conv_id", "turns").mapInArrow(solve, f"conv_id {kind}, place long, a long, b long, bytes long")
    if longest <= PIECE:
        return solved
    solved = materialise(solved, "pieces")
    ends = solved.where(F.col("place") % PIECE == PIECE - 1).withColumn("place", F.shiftright("place", 8))
    above = _prefixes(ends, -(-longest // PIECE)).select("conv_id", (F.col("place") + 1).alias("piece"), *[F.col(c).alias(f"above_{c}") for c in _SUMS])
    joined = solved.withColumn("piece", F.shiftright("place", 8)).join(above, ["conv_id", "piece"], "left")
    mixed = [F.col(c).bitwiseXOR(F.coalesce(f"above_{c}", F.lit(0))).alias(c) for c in ("a", "b")]
    return joined.select("conv_id", "place", *mixed, (F.col("bytes") + F.coalesce("above_bytes", F.lit(0))).alias("bytes"))


def _digests(ends: DataFrame) -> DataFrame:
    """(name, ends_sha256): the hash of the ids that end at each node.

    A hash reads its text in order, so the ids of one node must meet in one task.
    They arrive there as ready-made pieces of text, and are never held together."""
    kind = ends.schema["conv_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.column_stack([np.array(batch["name"].field(k)) for k in range(2)])
            same = np.r_[False, (names[1:] == names[:-1]).all(1)]
            starts = []
            for i, joined in enumerate(same):
                if not joined or i - starts[-1] == IDS:
                    starts.append(i)
            ids = batch["conv_id"].to_pylist()
            texts = [",".join(map(str, ids[i:j])) for i, j in zip(starts, [*starts[1:], len(ids)], strict=True)]
            rows = pa.array(starts, pa.int64())
            yield pa.RecordBatch.from_arrays([batch["name"].take(rows), batch["conv_id"].take(rows), pa.array(texts, pa.string())], ["name", "least", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row() -> pa.RecordBatch:
            name = pa.array([current], pa.struct([("a", pa.int64()), ("b", pa.int64())]))
            return pa.RecordBatch.from_arrays([name, pa.array([state.hexdigest()])], ["name", "ends_sha256"])

        for batch in batches:
            for name, ids in zip(batch["name"].to_pylist(), batch["ids"], strict=True):
                if name == current:
                    state.update(b",")
                else:
                    if state:
                        yield row()
                    current, state = name, hashlib.sha256()
                state.update(ids.as_py().encode())
        if state:
            yield row()

    texts = ends.repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id").mapInArrow(
        write, f"name struct<a:long,b:long>, least {kind}, ids string"
    )
    return texts.repartition("name").sortWithinPartitions("name", "least").mapInArrow(digest, "name struct<a:long,b:long>, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text, ordered by turn with nulls first;
    turns of the same number are ordered by a hash of role and text. A null role or
    text counts as empty. ``conversations`` (conv_id) may name further ones that
    have no turn. Rows without a conv_id take no part; other columns are ignored;
    a repeated row is another turn. Without any conversation nothing is returned.

    Columns: ``conv_id``, the smallest conversation with this opening; ``depth``,
    its turns; ``parent_conv_id``, the parent's conv_id (null at the root);
    ``n_convs``, how many conversations open so; ``n_children``; ``n_leaves``,
    nodes without children from here down; ``saved_tokens``, the UTF-8 bytes that
    storing each node from here down once saves; ``ends_sha256``, the SHA-256 of
    the ids of conversations that end here, ascending and joined by commas.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.octet_length(text).cast("long").alias("bytes")
    )
    ranked = global_rank(hashed, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], "rank")
    firsts = materialise(ranked.groupBy("conv_id").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n")), "conversations")
    placed = ranked.join(firsts, "conv_id").withColumn("place", F.col("rank") - F.col("first"))
    placed = placed.select("conv_id", "place", F.xxhash64("place", "a").alias("a"), F.xxhash64("place", "b").alias("b"), "bytes")
    longest = firsts.agg(F.max("n")).first()[0] or 0

    paths = _prefixes(placed, longest).select(
        "conv_id", (F.col("place") + 1).alias("depth"), F.struct("a", "b").alias("name"), F.col("bytes").alias("total")
    )
    everyone = firsts.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select("conv_id").where("conv_id is not null")).distinct()
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    paths = materialise(paths.unionByName(everyone.select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("name"), F.lit(0).cast("long").alias("total"))), "paths")

    # The parent of a prefix is found in its smallest conversation, one turn earlier.
    owned = paths.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("total").alias("total"), F.count(F.lit(1)).alias("n_convs"))
    upper = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"), F.col("total").alias("before"))
    nodes = materialise(owned.join(upper, ["conv_id", "depth"], "left").withColumn("before", F.coalesce("before", F.lit(0))), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialise(nodes.join(children, "name", "left").fillna(0, ["n_children"]), "nodes")

    # What each conversation shares: its path down to the first node of its own.
    ends = materialise(paths.groupBy("conv_id").agg(F.max(F.struct("depth", "name", "total")).alias("end")).select("conv_id", "end.*"), "ends")
    own = nodes.groupBy("conv_id").agg(F.min("before").alias("shared"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    shares = materialise(ends.join(own, "conv_id", "left").select("conv_id", F.coalesce("shared", "total").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")), "shares")
    totals = paths.join(shares, "conv_id").groupBy("name").agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.col("shared") - F.col("total"), F.lit(0))).alias("saved_below")
    )
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256().hexdigest()
    return (
        nodes.join(totals, "name").join(_digests(ends.select("name", "conv_id")), "name", "left").join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("saved_below") + (F.col("n_convs") - 1) * (F.col("total") - F.col("before"))).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
        )
    )
