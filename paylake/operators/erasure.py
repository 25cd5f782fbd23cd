"""Erasure on request: customers leave the tables, their transactions stay under an alias."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.sources.sinks import move_own_folder, remove_own_folder, scratch_path
from paylake.sources.tables import table_path

RESULT = "table_name string, rows_before long, rows_erased long, rows_after long, customers_erased long"


class ErasureIncomplete(RuntimeError):
    """A requested customer is still there; no table of ``warehouse`` was replaced."""

    def __init__(self, message: str, warehouse: str):
        super().__init__(message)
        self.warehouse = warehouse


def draw_aliases(requests: DataFrame, path: str) -> DataFrame:
    """(customer_id, alias), written to ``path``. An alias is random, so nothing
    leads back from it to the customer once these files are gone."""
    ids = requests.select("customer_id").where("customer_id IS NOT NULL").distinct()
    ids.withColumn("alias", F.concat(F.lit("erased-"), F.uuid())).write.parquet(path)
    return requests.sparkSession.read.parquet(path)


def erase(df: DataFrame, aliases: DataFrame, drop: bool) -> DataFrame:
    """``df`` without the rows of the customers in ``aliases``, or with their aliases."""
    if drop:
        return df.join(aliases, "customer_id", "left_anti").select(*df.columns)
    named = df.join(aliases.select("customer_id", F.col("alias").alias("_alias")), "customer_id", "left")
    return named.withColumn("customer_id", F.coalesce("_alias", "customer_id")).select(*df.columns)


def erase_customers(spark: SparkSession, requests: DataFrame, registers: Mapping[str, DataFrame], records: Mapping[str, DataFrame]) -> tuple[str, DataFrame]:
    """Copies tables to a new folder in shared storage and erases ``requests``
    (customer_id) there. Returns the folder and the counts per table.

    ``registers`` lose the customers' rows; ``records`` keep every row, under one alias
    per customer. All new versions are written and searched for requested
    IDs before the first old table is replaced. The aliases' files are deleted
    whatever happens.
    """
    warehouse = scratch_path(spark, "payments")
    for name, df in {**registers, **records}.items():
        df.write.parquet(table_path(warehouse, name))
    secret, staging = scratch_path(spark, "aliases"), scratch_path(spark, "erased")
    counts = []
    try:
        aliases = draw_aliases(requests, secret)
        for name in [*registers, *records]:
            old = spark.read.parquet(table_path(warehouse, name))
            erase(old, aliases, name in registers).write.parquet(table_path(staging, name))
            hit = old.join(aliases, "customer_id", "left_semi").agg(F.count(F.lit(1)), F.count_distinct("customer_id")).first()
            new = spark.read.parquet(table_path(staging, name))
            left = new.join(aliases, "customer_id", "left_semi").count()
            before, after = old.count(), new.count()
            if left or after != before - (hit[0] if name in registers else 0):
                raise ErasureIncomplete(f"{name}: {left} rows of requested customers left, {before} rows became {after}", warehouse)
            counts.append((name, before, hit[0], after, hit[1]))
    finally:
        remove_own_folder(spark, secret)
    for name, *_ in counts:
        remove_own_folder(spark, table_path(warehouse, name))
        move_own_folder(spark, table_path(staging, name), table_path(warehouse, name))
    return warehouse, spark.createDataFrame(counts, RESULT)
