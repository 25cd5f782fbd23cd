"""Global ranks and running totals without funnelling rows into one task.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into a
single partition. Here the input is range-partitioned and sorted, each
partition counts (or sums) its rows, and the small per-partition totals give
each partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.session import cut_lineage


def _partition_offsets(df: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Per partition id: the totals of all earlier partitions (one row per
    partition, so the unpartitioned window below sees only a handful of rows)."""
    per = df.groupBy("_pid").agg(*[F.sum(c).alias(c) for c in sums])
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(
        per.select("_pid", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_off_{c}") for c in sums])
    )


def _partitioned(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """Rows in range partitions with their partition's number. Ranks and offsets
    both start from this one written copy: planned twice, the boundaries could
    be sampled differently."""
    return cut_lineage(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1-based position under ``order``; ``order`` must be a
    total order (end it with a unique key) so ranks are reproducible."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = _partitioned(df, n, order).withColumn("_one", F.lit(1))
    within = Window.partitionBy("_pid").orderBy(*order)
    local = ordered.withColumn("_local", F.row_number().over(within))
    offsets = _partition_offsets(ordered, ["_one"])
    out = local.join(offsets, "_pid").withColumn(name, (F.col("_off__one") + F.col("_local")).cast("long"))
    return out.drop("_pid", "_one", "_local", "_off__one")


def running_totals(df: DataFrame, order: Sequence[Column], values: Sequence[str],
                   partitions: int | None = None) -> DataFrame:
    """Adds ``cum_<v>`` = sum of ``v`` over all rows up to and including this
    one under ``order`` (a total order)."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = _partitioned(df, n, order)
    within = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ordered.withColumns({f"_loc_{v}": F.sum(v).over(within) for v in values})
    offsets = _partition_offsets(ordered, list(values))
    out = local.join(offsets, "_pid").withColumns(
        {f"cum_{v}": F.col(f"_off_{v}") + F.col(f"_loc_{v}") for v in values}
    )
    return out.drop("_pid", *[f"_loc_{v}" for v in values], *[f"_off_{v}" for v in values])


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with their rank. ``orderBy().limit()``
    plans a distributed top-k: each partition keeps ``n`` rows before merging."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), tiebreak: Sequence[str] = ()) -> DataFrame:
    """Exact median of ``value`` per group (the mean of the two middle values
    for an even count), without gathering a group into one task.

    Rows are ranked globally under ``(by, value, tiebreak)`` with range
    partitioning, so a hot group is spread over many partitions; each group's
    first rank and size then locate its middle positions.
    """
    keys = list(by)
    rows = df.where(F.col(value).isNotNull()).select(*keys, value, *tiebreak)
    order = [F.col(c).asc_nulls_first() for c in keys] + [F.col(value).asc()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    ranked = global_rank(rows, order, name="_r")
    bounds = ranked.groupBy(*keys).agg(F.min("_r").alias("_first"), F.count(F.lit(1)).alias("_n"))
    lo = F.col("_first") + F.floor((F.col("_n") - 1) / 2)
    hi = F.col("_first") + F.floor(F.col("_n") / 2)
    if keys:
        joined = ranked.join(bounds, keys, "inner")
    else:
        from paylake.operators.quality import with_scalars

        joined = with_scalars(ranked, bounds)
    mids = joined.where((F.col("_r") == lo) | (F.col("_r") == hi))
    return mids.groupBy(*keys).agg(F.avg(value).alias("median"))
