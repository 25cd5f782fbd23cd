"""Jobs over whole warehouses: how tables join, and erasing customers on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.operators.erasure import erase_customers
from paylake.operators.relations import find_relationships
from paylake.sources.tables import read_table

RELATED = ("merchant_master", "customer_master", "txn_landing", "settlements", "ledger_entries", "partner_rows", "promos", "decision_log")


def relationship_discovery(spark: SparkSession, root: str, tables: tuple[str, ...] = RELATED) -> DataFrame:
    """Which columns refer to which keys, judged by their values alone."""
    return find_relationships({name: read_table(spark, root, name) for name in tables})


def customer_erasure_run(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    """Erases customers from a new copy of the payments tables and counts what went;
    see ``erased_warehouse``, which also says where the copy is."""
    return erased_warehouse(spark, root, requests)[1]


def erased_warehouse(spark: SparkSession, root: str, requests: DataFrame | None = None) -> tuple[str, DataFrame]:
    """(folder, counts per table). The tables of ``root`` are copied to a new folder in
    shared storage and stay as they are; customers are erased from the copy.
    ``requests`` holds a customer_id per row, by default every inactive customer."""
    customers, *records = [(name, read_table(spark, root, name)) for name in ("customer_master", "txn_landing", "ledger_entries", "promos")]
    return erase_customers(spark, customers[1].where("NOT is_active") if requests is None else requests, dict([customers]), dict(records))
