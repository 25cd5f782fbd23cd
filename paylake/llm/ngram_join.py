"""Similarity join of documents on word n-grams.

Documents are rows and n-grams are columns of a sparse incidence matrix A; the
overlap of two documents is an entry of A times its transpose. The product is
never formed as a whole:

* Columns are ordered from rare to frequent. Two documents similar enough must
  share a column within the first few of each, so only that block of columns is
  multiplied first. How many columns it has follows from the size of a row.
* A shared column's position bounds the overlap that is still possible. Pairs
  whose bound falls short of what their two sizes require are discarded.
* The rest of the product is computed for the surviving pairs alone.

Within a frequent column, rows are first compared with one representative and
joined into components; only rows of different components meet afterwards. A
large group of near copies costs one comparison a member, not one a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.components import connected_components
from paylake.llm.rowfilter import mark_keys, marked
from paylake.llm.shingles import shingle_sets, small_batches
from paylake.llm.storage import materialise

WEIGHT_BITS = 20  # columns share 2^20 frequency counters: 8 MB, whatever the corpus
PIECES = 64  # the counters travel in so many parts


def _bucket(columns: np.ndarray) -> np.ndarray:
    return (columns >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)


def _row_id(columns: np.ndarray) -> int:
    """One number for a set of columns; equal sets are one row of the matrix."""
    return int((columns * np.uint64(0xD6E8FEB86659FD93) + np.uint64(len(columns))).sum(dtype=np.uint64).view(np.int64) if len(columns) else 0)


def matrix_rows(docs: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, row, size) of every document, and how often the columns of each
    counter occur in all of them. One scan gives both."""
    names = ["doc_id", "row", "size", "piece", "counts"]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << WEIGHT_BITS, np.int64)
        ids = None
        for batch in small_batches(batches):
            ids, rows, sizes = batch["doc_id"], [], []
            for columns in shingle_sets(batch["text"].to_pylist(), width):
                rows.append(_row_id(columns))
                sizes.append(len(columns))
                np.add.at(total, _bucket(columns), 1)
            n = len(rows)
            values = [ids, pa.array(rows, pa.int64()), pa.array(sizes, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())]
            yield pa.RecordBatch.from_arrays(values, names)
        if ids is not None:
            counts = pa.array([part.astype("<u4").tobytes() for part in np.split(total, PIECES)], pa.binary())
            values = [pa.nulls(PIECES, ids.type), pa.nulls(PIECES, pa.int64()), pa.nulls(PIECES, pa.int64()), pa.array(range(PIECES), pa.int32()), counts]
            yield pa.RecordBatch.from_arrays(values, names)

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(c.as_py(), "<u4").astype(np.int64) for batch in batches for c in batch["counts"])
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["piece", "counts"])

    found = materialise(docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, row long, size long, piece int, counts binary"), "rows")
    weights = np.zeros((PIECES, (1 << WEIGHT_BITS) // PIECES), np.int64)
    for piece, counts in found.where("piece is not null").select("piece", "counts").groupBy("piece").applyInArrow(add, "piece int, counts binary").collect():
        weights[piece] = np.frombuffer(counts, np.int64)
    return found.where("piece is null").select("doc_id", "row", "size"), weights.ravel()


def _first_columns(docs: DataFrame, width: int, percent: int, shared: Broadcast[np.ndarray]) -> DataFrame:
    """(column, row, size, position, frequent): the block of rarest columns in
    which a row must meet every row similar to it. ``frequent`` marks columns
    whose counter in ``shared`` stands far above the others."""
    frequent = 8 * shared.value.mean() + 64

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal rows meet in one row here already
        for batch in small_batches(batches):
            out: list[tuple[np.ndarray, ...]] = []
            for columns in shingle_sets(batch["text"].to_pylist(), width):
                n = len(columns)
                row = _row_id(columns)
                if not n or row in seen:
                    continue
                seen.add(row)
                weight = shared.value[_bucket(columns)]
                first = np.argsort(weight, kind="stable")[: n - (percent * n + 99) // 100 + 1]
                k = len(first)
                out.append((columns[first].view(np.int64), np.full(k, row), np.full(k, n, np.int32), np.arange(k, dtype=np.int32), weight[first] > frequent))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["column", "row", "size", "position", "frequent"])

    return docs.select("text").mapInArrow(entries, "column long, row long, size int, position int, frequent boolean")


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two rows that share a column can still reach the similarity:
    the overlap left from that column on against what their sizes require."""
    left = F.least(F.col(f"{a}.size") - F.col(f"{a}.position"), F.col(f"{b}.size") - F.col(f"{b}.position"))
    return (100 + percent) * left.cast("long") >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size")).cast("long")


def _columns_of(docs: DataFrame, rows: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(row, columns) of the wanted rows, from one document each. A bitmap of
    fixed size tells the scan which documents to take apart again."""
    chosen = rows.join(wanted, "row", "left_semi").groupBy("row").agg(F.min("doc_id").alias("doc_id"))
    bitmap = mark_keys(chosen.select(F.xxhash64("doc_id").alias("key")), "key")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            batch = batch.filter(pa.array(marked(bitmap.value, batch["key"].to_numpy())))
            if batch.num_rows:
                found = [(_row_id(s), s.tobytes()) for s in shingle_sets(batch["text"].to_pylist(), width)]
                yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.binary())], ["row", "columns"])

    taken = docs.select("text", F.xxhash64("doc_id").alias("key")).mapInArrow(take, "row long, columns binary")
    sets = materialise(taken.join(chosen.select("row"), "row", "left_semi").dropDuplicates(["row"]), "columns")
    bitmap.destroy()
    return sets


def _linked(pairs: DataFrame, docs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full overlap reaches the similarity."""
    pairs = materialise(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    sets = _columns_of(docs, rows, wanted, width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(x) > len(y):
                    x, y = y, x
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                overlap = int((y[at] == x).sum())
                keep.append((100 + percent) * overlap >= percent * (len(x) + len(y)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(sets.select(F.col("row").alias("a"), F.col("columns").alias("x")), "a")
        .join(sets.select(F.col("row").alias("b"), F.col("columns").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(compare, "a long, b long")
    )


def ngram_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents link when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more, compared in whole numbers.
    ``component_id`` is the smallest ``doc_id`` reachable by links.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null,
    empty or blank text has no shingles and links with nothing. Repeated rows
    each return a row. Rows without a ``doc_id`` are returned with a null
    component unless another row of their group has one.
    """
    rows, weights = matrix_rows(docs, width)
    counters = docs.sparkSession.sparkContext.broadcast(weights)
    entries = _first_columns(docs, width, percent, counters)

    # Columns that only one row has link nothing. Frequent ones are shared for certain and are not gathered.
    # One window decides the first and keeps the second out of its partitions.
    same = Window.partitionBy(F.when(~F.col("frequent"), F.col("column")).otherwise(F.xxhash64("column", "row")))
    low, high = F.min("row").over(same), F.max("row").over(same)
    seen = entries.withColumns({"low": low, "high": high}).where("frequent or low != high")
    shared = materialise(seen.select("column", "row", "size", "position"), "shared")
    counters.destroy()

    # Each row against the representative of its columns: the row with the fewest rarer columns.
    # It is written first: Spark splits a skewed join only if neither side is an aggregate on the same key.
    leader = materialise(shared.groupBy("column").agg(F.min(F.struct("position", "size", "row")).alias("leader")), "leaders")
    star = (
        shared.alias("m").join(leader.selectExpr("column", "leader.*").alias("l"), "column")
        .where((F.col("m.row") != F.col("l.row")) & _possible("m", "l", percent))
        .select(F.least("m.row", "l.row").alias("a"), F.greatest("m.row", "l.row").alias("b"))
        .distinct()
    )
    links = materialise(_linked(star, docs, rows, width, percent), "links")
    found = materialise(connected_components(links, "a", "b"), "components")

    # What shares a column and is not in one component yet: all others against the column's largest component.
    known = shared.join(found, shared.row == found.node, "left").select(shared["*"], F.coalesce("component", "row").alias("part"))
    known = materialise(known, "known")
    parts = known.groupBy("column", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("column").agg(F.max(F.struct("n", "part")).getField("part").alias("largest"), F.count(F.lit(1)).alias("parts"))
    others = known.join(materialise(largest.where("parts > 1"), "largest"), "column").where("part != largest").drop("parts", "largest")
    rest = (
        others.alias("m").join(known.alias("l"), (F.col("m.column") == F.col("l.column")) & (F.col("m.part") != F.col("l.part")) & _possible("m", "l", percent))
        .select(F.least("m.row", "l.row").alias("a"), F.greatest("m.row", "l.row").alias("b"))
        .distinct()
    )
    links = links.unionByName(_linked(rest, docs, rows, width, percent))
    groups = connected_components(links, "a", "b")

    # From rows of the matrix back to documents.
    members = rows.join(groups, rows.row == groups.node, "left").select(
        "doc_id", "size", F.when(F.col("size") > 0, F.coalesce("component", "row")).alias("part")
    )
    smallest = materialise(members.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("smallest")), "smallest")
    return members.join(smallest, "part", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )
