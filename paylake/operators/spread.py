"""Dealing large tables out to as many tasks as their rows need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys``, at most about a million of its ``rows`` to a task.

    Left alone, Spark first sorts or hashes rows where they are read, and a split of a
    well-compressed file holds many millions. The session's number of shuffle partitions
    is fixed as well. Tables that fit one task stay as they are.
    """
    if rows <= ROWS_PER_TASK:
        return df
    spark = df.sparkSession
    busy = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(max(-(-rows // ROWS_PER_TASK), busy), *keys)


def crowded(df: DataFrame, rows: int, key: str) -> Column | None:
    """Condition for the rows whose ``key`` has more rows than a task should hold.

    None if there are none. Keys are counted by hash, so a few others may meet it too,
    but always with all of their rows.
    """
    if rows <= ROWS_PER_TASK:
        return None
    part = F.pmod(F.hash(key), F.lit(65536))
    counts = df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    full = [r[0] for r in counts.where(F.col("_n") > ROWS_PER_TASK).collect()]
    return part.isin(full) if full else None
