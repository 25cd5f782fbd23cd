"""Session helpers: shared checkpoint folder and the settings the jobs expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting is required: executors cannot read each other's
    disks. A local session without it uses a folder beside its warehouse.
    """
    d = spark.conf.get(CHECKPOINT_KEY, None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set(CHECKPOINT_KEY, d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder, so lost executors recompute
    from stable files rather than from the whole lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC wall clock and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark
