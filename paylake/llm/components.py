"""Connected components of a link table, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.storage import materialise


def _to_smallest(links: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Hangs the neighbours of every node on the smallest one among them.

    ``links`` has (node, other). The minimum is pre-aggregated before the
    shuffle and written; adaptive execution can then split the join back, so a
    node with very many neighbours does not end in one task.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    least = materialise(least, "least")
    joined = links.join(least, "node")
    if keep_larger_only:
        moved = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        moved = joined.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            least.select("node", F.col("least").alias("other"))
        )
    return moved.where(F.col("node") != F.col("other")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node in a link between two different nodes;
    ``component`` is the smallest node reachable.

    Alternates two steps until nothing changes: larger neighbours move to the
    smallest neighbour, then smaller ones do. Every round is written to the
    shared folder. Nodes without links are absent: they are their own component.
    """
    pairs = links.where(F.col(left) != F.col(right))
    current = materialise(
        pairs.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other")).distinct(), "links"
    )
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select("node", F.col("other").alias("component")).unionByName(
                current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            )
        before = state
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger_moved = materialise(_to_smallest(both, True), "links")
        current = materialise(_to_smallest(larger_moved, False), "links")
