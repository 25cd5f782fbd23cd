"""Projection, validity filters, deduplication and enrichment of landed lines.

Landed transaction lines are all text. Silver is the typed, deduplicated form:
one row per trimmed transaction ID whose amount is a plain decimal number,
keeping the most recently landed line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.columns import (
    MONEY,
    is_blank,
    iso_date,
    plain_number,
    upper_trim,
)
from paylake.operators.spread import crowded, spread


def cast_columns(df: DataFrame, types: dict[str, str], upper: Sequence[str] = ()) -> DataFrame:
    """Casts text columns; bad values become NULL. ``upper`` columns are trimmed
    and upper-cased first."""
    out = {}
    for name, dtype in types.items():
        c = upper_trim(name) if name in upper else F.col(name)
        if dtype == "date":
            out[name] = iso_date(c)
        elif dtype.startswith("decimal"):
            out[name] = plain_number(c, dtype)
        else:
            out[name] = c.try_cast(dtype)
    for name in upper:
        if name not in types:
            out[name] = upper_trim(name)
    return df.withColumns(out)


def valid_lines(landing: DataFrame, min_amount: float = 0, strict: bool = False) -> DataFrame:
    """Lines with a non-blank ID and a plain-number amount ``>= min_amount``
    (``> min_amount`` when ``strict``). Adds ``txn_id`` (trimmed) and
    ``amount_value`` (money)."""
    amount = plain_number("amount")
    exact = plain_number("amount", "decimal(38,18)")  # a rounded amount could cross the bound
    bound = exact > F.lit(min_amount) if strict else exact >= F.lit(min_amount)
    return (
        landing.where(~is_blank("transaction_id") & bound)
        .withColumn("txn_id", F.trim("transaction_id"))
        .withColumn("amount_value", amount)
    )


def dedup_latest(df: DataFrame, key: str | Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order_by`` (newest first).

    Callers route NULL keys around this step, so no single window partition
    collects them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_landed(df: DataFrame, rows: int, key: str, order_by: Sequence[Column]) -> DataFrame:
    """``dedup_latest`` for tables of any size, of at most ``rows`` rows.

    A key with more lines than a task should hold is first cut down to its one
    line where the lines are read, so it does not pile up in one task.
    """
    repeated = crowded(df, rows, key)
    if repeated is not None:
        df = df.where(~repeated).unionByName(dedup_latest(df.where(repeated), key, order_by))
    return dedup_latest(spread(df, rows, key), key, order_by)


def silver(landing: DataFrame, strict: bool = False) -> DataFrame:
    """Typed, deduplicated transactions.

    One row per trimmed transaction ID among valid lines; the latest
    ``landed_at`` wins, ties broken by the greatest source file, amount,
    status and then the remaining columns, so the survivor is deterministic.
    ``strict`` keeps only amounts above zero (the staging rule).
    """
    lines = valid_lines(landing, strict=strict).withColumn("status_u", upper_trim("status"))
    latest = dedup_landed(
        lines,
        landing.count(),
        "txn_id",
        [
            F.col("landed_at").desc_nulls_last(),
            F.col("source_file").desc_nulls_last(),
            F.col("amount_value").desc_nulls_last(),
            F.col("status_u").desc_nulls_last(),
            F.col("merchant_id").desc_nulls_last(),
            F.col("customer_id").desc_nulls_last(),
            F.col("transaction_date").desc_nulls_last(),
            F.col("payment_method").desc_nulls_last(),
            F.col("payment_gateway").desc_nulls_last(),
        ],
    )
    return latest.select(
        F.col("txn_id").alias("transaction_id"),
        F.col("amount_value").cast(MONEY).alias("amount"),
        F.col("status_u").alias("status"),
        "merchant_id",
        "customer_id",
        iso_date("transaction_date").alias("transaction_date"),
        "payment_method",
        "payment_gateway",
        "source_file",
        "landed_at",
    )


def dedup_first(landing: DataFrame) -> DataFrame:
    """First-arrived line per trimmed ID; lines without an ID pass through.

    Arrival is ``(landed_at, source_file)``; among tied lines the smallest by
    the remaining fields (NULLs first) wins.
    """
    keyed = landing.where(~is_blank("transaction_id")).withColumn("_k", F.trim("transaction_id"))
    first = dedup_landed(
        keyed,
        landing.count(),
        "_k",
        [
            F.col("landed_at").asc_nulls_first(),
            F.col("source_file").asc_nulls_first(),
            F.col("amount").asc_nulls_first(),
            F.col("status").asc_nulls_first(),
            F.col("merchant_id").asc_nulls_first(),
            F.col("customer_id").asc_nulls_first(),
            F.col("transaction_date").asc_nulls_first(),
            F.col("payment_method").asc_nulls_first(),
            F.col("payment_gateway").asc_nulls_first(),
            F.col("transaction_id").asc_nulls_first(),
        ],
    ).drop("_k")
    return first.unionByName(landing.where(is_blank("transaction_id")))


def filter_after(df: DataFrame, column: str, cutoff) -> DataFrame:
    """Rows strictly after the cutoff; the cutoff itself and NULLs are excluded."""
    return df.where(F.col(column) > F.lit(cutoff))


def enrich(df: DataFrame, merchants: DataFrame, key: str = "merchant_id",
           attrs: Sequence[str] = ("merchant_name", "category", "city")) -> DataFrame:
    """Adds merchant attributes and ``quality_flag`` (CLEAN when the key exists
    in the dimension, else UNMATCHED). A left join: no row is lost."""
    dim = merchants.select(key, *attrs).withColumn("_matched", F.lit(True))
    joined = df.join(dim, key, "left")
    return joined.withColumn(
        "quality_flag", F.when(F.col("_matched"), F.lit("CLEAN")).otherwise(F.lit("UNMATCHED"))
    ).drop("_matched")


def stage(landing: DataFrame, as_of) -> DataFrame:
    """Staging view: keyed lines with a positive plain-number amount, typed and
    stamped with the load time. Repeated lines stay; blank IDs are kept."""
    amount = plain_number("amount")
    exact = plain_number("amount", "decimal(38,18)")  # 0.004 is positive, though it rounds to nothing
    return landing.where(F.col("transaction_id").isNotNull() & (exact > 0)).select(
        "transaction_id",
        "customer_id",
        "merchant_id",
        amount.alias("amount"),
        "payment_method",
        iso_date("transaction_date").alias("transaction_date"),
        upper_trim("status").alias("transaction_status"),
        F.lit(as_of).cast("timestamp").alias("loaded_at"),
    )


def stage_counts(landing: DataFrame, max_bad_pct: float = 5.0) -> DataFrame:
    """Row funnel of a run in one pass: input, after the validity filter,
    after dedup, output, bad share and survival, with the gate's status."""
    exact = plain_number("amount", "decimal(38,18)")  # -0.001 is negative, though it rounds to 0
    ok = ~is_blank("transaction_id") & (exact >= 0)
    agg = landing.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.coalesce(ok, F.lit(False))).alias("after_filter"),
        F.count_distinct(F.when(ok, F.trim("transaction_id"))).alias("after_dedup"),
    )
    from paylake.functions.columns import pct

    return agg.select(
        "input_rows",
        "after_filter",
        "after_dedup",
        F.col("after_dedup").alias("output_rows"),
        pct(F.col("input_rows") - F.col("after_filter"), "input_rows").alias("bad_pct"),
        pct("after_dedup", "input_rows").alias("survival_pct"),
    ).withColumn(
        "status",
        F.when(F.col("bad_pct") > max_bad_pct, F.lit("HALTED")).otherwise(F.lit("SUCCESS")),
    )
