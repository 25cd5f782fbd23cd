"""Readers for the table folder: one Parquet dataset per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "merchant_master",
    "customer_master",
    "txn_landing",
    "settlements",
    "ledger_entries",
    "feed_files",
    "partner_rows",
    "promos",
    "metric_points",
    "deployments",
    "pipeline_runs",
    "lineage_edges",
    "documents",
    "embeddings",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_partition(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """One partition of a partitioned Parquet layer (partition pruning applies)."""
    from pyspark.sql import functions as F

    return spark.read.parquet(path).where(F.col(column) == F.lit(value))
