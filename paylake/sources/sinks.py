"""Sinks on plain Parquet/CSV folders: partition overwrite, insert-only merge,
incremental upsert by high-water mark, quarantine output and per-partner feeds.

Plain Parquet has no transactions, so every rewrite is a dynamic partition
overwrite: Spark writes the new content of the touched partitions to a staging
folder of its own and swaps it in once all tasks are done. So a rewrite may read
the partitions it replaces. One writer per target is assumed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paylake.session import checkpoint_dir, cut_lineage


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint folder for this run."""
    return os.path.join(checkpoint_dir(spark), "paylake", *parts, uuid.uuid4().hex)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a staging folder this module created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move_own_folder(spark: SparkSession, source: str, target: str) -> None:
    """Moves a folder created in the same run to a place that is free."""
    fs, p = _fs(spark, source)
    if not fs.rename(p, _fs(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Partitioned write; a rerun replaces only the partitions it writes.
    ``rebalance`` lets AQE split a large partition value over several tasks."""
    writer = (df.hint("rebalance", *by).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy(*by).format(fmt))
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def write_quarantine(df: DataFrame, path: str, reason: Column, source: Column, as_of: datetime,
                     batch_id: str) -> int:
    """Rejected rows with reason, source and time, as CSV partitioned by day
    and batch: a retried batch replaces its own output, never another's. Empty input
    writes nothing. Returns the number of rows written."""
    out = df.withColumns({
        "_quarantine_reason": reason,
        "_quarantine_source": source,
        "_quarantined_at": F.lit(as_of).cast("timestamp"),
        "_quarantine_date": F.lit(as_of.date().isoformat()),
        "_batch": F.lit(batch_id),
    })
    if out.isEmpty():
        return 0
    out = out.persist()
    n = out.count()
    overwrite_partitions(out, path, ["_quarantine_date", "_batch"], fmt="csv")
    out.unpersist()
    return n


def merge_insert(batch: DataFrame, target: DataFrame | None, key: str, loaded_at: datetime) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``target`` (one per key,
    first in the batch order already applied by the caller), stamped with
    ``_loaded_at``. The anti join keeps the merge insert-only."""
    fresh = batch.dropDuplicates([key])
    if target is not None:
        fresh = fresh.join(target.select(key).distinct(), key, "left_anti")
    return fresh.withColumn("_loaded_at", F.lit(loaded_at).cast("timestamp"))


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def incremental_upsert(spark: SparkSession, rows: DataFrame, path: str, key: str, cursor: str,
                       partition_by: str) -> dict[str, int]:
    """First run writes everything. Later runs take rows whose ``cursor`` is
    strictly above the stored maximum and replace rows by ``key``, rewriting
    only the partitions touched (including one a key moved out of).

    The maximum is stored beside the target once all partitions are in place. So a
    run that stopped halfway is made good by the next; a target without a
    stored maximum takes every row again.
    """
    marks = path.rstrip("/") + "._marks"
    if not path_exists(spark, path):
        overwrite_partitions(rows, path, [partition_by])
        spark.read.parquet(path).agg(F.max(cursor).alias("mark")).write.mode("append").parquet(marks)
        return {"inserted": spark.read.parquet(path).count(), "rewritten_partitions": -1}
    current = spark.read.parquet(path)
    new = rows
    if path_exists(spark, marks):
        hwm = spark.read.parquet(marks).agg(F.max("mark").alias("_hwm"))
        new = rows.join(F.broadcast(hwm), F.col("_hwm").isNull() | (F.col(cursor) > F.col("_hwm")), "inner").drop("_hwm")
    new = new.persist()
    inserted = new.count()
    if not inserted:
        new.unpersist()
        return {"inserted": 0, "rewritten_partitions": 0}
    fresh = new.select(key).distinct().withColumn("_new", F.lit(True))
    held = current.select(key, partition_by).join(fresh, key, "left").groupBy(partition_by).agg(F.count("_new").alias("_replaced"), F.count(F.lit(1)).alias("_rows"))
    moved = held.where("_replaced > 0").select(partition_by, (F.col("_replaced") == F.col("_rows")).alias("_emptied"))
    filled = new.select(partition_by, F.lit(False).alias("_emptied")).distinct()
    touched = cut_lineage(moved.union(filled).groupBy(F.col(partition_by).alias("_part")).agg(F.every("_emptied").alias("_emptied")))  # a row per partition
    emptied = touched.where("_emptied").select("_part").collect()
    keep = current.join(F.broadcast(touched), F.col(partition_by).eqNullSafe(F.col("_part")), "left_semi")
    keep = keep.join(new.select(key), key, "left_anti")
    reached = cut_lineage(new.agg(F.max(cursor).alias("mark")))
    overwrite_partitions(keep.unionByName(new.select(*current.columns)), path, [partition_by])
    new.unpersist()
    for (value,) in emptied:  # no new row replaces these, so they are overwritten with nothing
        folder = f"{partition_by}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        current.limit(0).drop(partition_by).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")
    reached.write.mode("append").parquet(marks)
    return {"inserted": inserted, "rewritten_partitions": touched.count()}


def partner_feeds(df: DataFrame, path: str, partner_col: str = "partner_id") -> None:
    """One Parquet folder per partner (``partner_id=...``)."""
    overwrite_partitions(df, path, [partner_col])


def read_json_batches(spark: SparkSession, path: str, schema) -> tuple[DataFrame, DataFrame]:
    """Non-empty ``.json`` files under a prefix, each one object or an array;
    returns (records, unreadable files) instead of skipping bad files."""
    raw = (spark.read.option("multiLine", True).option("recursiveFileLookup", True)
           .option("pathGlobFilter", "*.json").option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt_record")
           .schema(StructType([*schema.fields, StructField("_corrupt_record", StringType())])).json(path)
           .withColumn("_file", F.col("_metadata.file_path")))
    raw = cut_lineage(raw)  # Spark refuses to count the corrupt column straight from the files
    corrupt = raw.where(F.col("_corrupt_record").isNotNull()).select("_file").distinct()
    rows = raw.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    return rows, corrupt


def ingest_bronze(spark: SparkSession, path: str, run_id: str) -> DataFrame | None:
    """Headed CSV read as text with lineage columns; a missing path skips the day."""
    if not path_exists(spark, path):
        return None
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return df.withColumns({
        "ingestion_timestamp": F.current_timestamp(),
        "source_file": F.col("_metadata.file_name"),
        "pipeline_run_id": F.lit(run_id),
    })


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.option("header", True)
    return reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", True).csv(path)


def write_table(df: DataFrame, name: str, mode: str = "append") -> None:
    df.write.mode(mode).saveAsTable(name)
