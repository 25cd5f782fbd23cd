"""Analytical questions over Silver: named measures by a dimension, top-N
lists, failure rates, spend thresholds, inactivity, growth and refund rates.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from datetime import date

from py4j.java_gateway import is_instance_of
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.columns import MONEY, pct, ratio_money, sum_if
from paylake.operators.ranking import global_rank, top_n


def _status(s: str) -> Column:
    return F.coalesce(F.col("status") == s, F.lit(False))


# Named measures over Silver rows. Each is a builder of an aggregate Column.
MEASURES: dict[str, Callable[[], Column]] = {
    "revenue": lambda: sum_if(_status("COMPLETED"), "amount"),
    "txn_count": lambda: F.count(F.lit(1)),
    "failed_count": lambda: F.count_if(_status("FAILED")),
    "failure_rate_pct": lambda: pct(F.count_if(_status("FAILED")), F.count(F.lit(1))),
    "avg_amount": lambda: F.round(F.avg("amount"), 2).cast(MONEY),
    "unique_customers": lambda: F.count_distinct("customer_id"),
}


def metric_query(facts: DataFrame, by: Sequence[str], metrics: Sequence[str],
                 where: Column | None = None, having: Column | None = None) -> DataFrame:
    """Named measures grouped by any columns of the (already joined) facts."""
    rows = facts if where is None else facts.where(where)
    out = rows.groupBy(*by).agg(*[MEASURES[m]().alias(m) for m in metrics])
    return out if having is None else out.where(having)


def with_category(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    dim = merchants.select("merchant_id", "category")
    return silver.join(dim, "merchant_id", "left")


def top_merchants(silver: DataFrame, merchants: DataFrame, n: int = 10) -> DataFrame:
    agg = silver.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        MEASURES["revenue"]().alias("revenue"), F.count(F.lit(1)).alias("txn_count")
    )
    top = top_n(agg, [F.col("revenue").desc(), F.col("merchant_id").asc()], n)
    names = merchants.select("merchant_id", "merchant_name")
    return top.join(names, "merchant_id", "left").select(
        "rank", "merchant_id", "merchant_name", "revenue", "txn_count"
    )


def failure_rate_by(silver: DataFrame, column: Column, name: str) -> DataFrame:
    """Total, failed and rate per value of ``column`` (NULL a group)."""
    agg = silver.groupBy(column.alias(name)).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(_status("FAILED")).alias("failed")
    )
    return agg.withColumn("failure_rate_pct", pct("failed", "total"))


def customer_spend(silver: DataFrame, customers: DataFrame, min_total: float = 1000) -> DataFrame:
    """Completed spend per known customer above ``min_total``, ranked; no
    contact columns leave this function."""
    agg = silver.groupBy("customer_id").agg(
        sum_if(_status("COMPLETED"), "amount").alias("total_spent"),
        F.count_if(_status("COMPLETED")).alias("orders"),
    ).where(F.col("total_spent") > min_total)
    known = agg.join(customers.select("customer_id", "full_name", "tier", "city"), "customer_id")
    ranked = global_rank(known, [F.col("total_spent").desc(), F.col("customer_id").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "customer_id", "full_name", "tier", "city", "total_spent", "orders")


def inactive_customers(silver: DataFrame, customers: DataFrame, as_of: date,
                       tier: str = "GOLD", days: int = 30) -> DataFrame:
    """Customers of ``tier`` with no transaction in ``(as_of - days, as_of]``."""
    d = F.col("transaction_date")
    dated = silver.where(d.isNotNull() & (d <= F.lit(as_of)))
    recent = dated.where(d > F.date_sub(F.lit(as_of), days)).select("customer_id")
    last = dated.groupBy("customer_id").agg(F.max(d).alias("last_txn_date"))
    cands = customers.where(F.col("tier") == tier).select("customer_id", "city")
    idle = cands.join(recent, "customer_id", "left_anti")
    return idle.join(last, "customer_id", "left").select("customer_id", "city", "last_txn_date")


def month_growth(silver: DataFrame, as_of: date, by: str = "merchant_id") -> DataFrame:
    """Summed amount this calendar month against last, for groups in both."""
    this_start = F.trunc(F.lit(as_of), "month")
    last_start = F.add_months(this_start, -1)
    month = F.trunc("transaction_date", "month")
    rows = silver.where(F.col(by).isNotNull() & (month >= last_start) & (month <= this_start))
    agg = rows.groupBy(by).agg(
        F.sum(F.when(month == this_start, F.col("amount"))).cast(MONEY).alias("this_month"),
        F.sum(F.when(month == last_start, F.col("amount"))).cast(MONEY).alias("last_month"),
    ).where(F.col("this_month").isNotNull() & F.col("last_month").isNotNull())
    growth = F.when(F.col("last_month") == 0, F.lit(0.0)).otherwise(
        F.round((F.col("this_month") - F.col("last_month")).cast("decimal(20,2)") * 100
                / F.col("last_month").cast("decimal(20,2)"), 2).cast("double")
    )
    return agg.withColumn("growth_pct", growth)


def refund_rate(silver: DataFrame, merchants: DataFrame, as_of: date, n: int = 5) -> DataFrame:
    """Top merchants by REFUNDED share of refunded, completed and failed rows,
    year to date, over known (CLEAN) merchants only."""
    d = F.col("transaction_date")
    names = merchants.select("merchant_id", "merchant_name")
    rows = silver.where(
        (d >= F.trunc(F.lit(as_of), "year")) & (d <= F.lit(as_of))
        & F.col("status").isin("REFUNDED", "COMPLETED", "FAILED")
    ).join(names.select("merchant_id"), "merchant_id", "left_semi")
    agg = rows.groupBy("merchant_id").agg(
        F.count_if(_status("REFUNDED")).alias("refunded"), F.count(F.lit(1)).alias("considered")
    ).withColumn("refund_rate_pct", pct("refunded", "considered"))
    top = top_n(agg, [F.col("refund_rate_pct").desc(), F.col("merchant_id").asc()], n)
    return top.join(names, "merchant_id", "left").select(
        "rank", "merchant_id", "merchant_name", "refunded", "considered", "refund_rate_pct"
    )


def flag_merchants(silver: DataFrame, min_txns: int = 2, max_avg: float = 1000) -> DataFrame:
    """Merchants with enough transactions whose revenue per transaction is low."""
    agg = silver.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("txn_count"), MEASURES["revenue"]().alias("total_revenue")
    ).withColumn("revenue_per_txn", ratio_money("total_revenue", "txn_count"))
    flagged = agg.where((F.col("txn_count") >= min_txns) & (F.col("revenue_per_txn") < max_avg))
    reason = F.format_string(
        "revenue per transaction %s is below %s over %d transactions",
        F.col("revenue_per_txn").cast("string"), F.lit(f"{max_avg:,.0f}"), F.col("txn_count"),
    )
    return flagged.select("merchant_id", "txn_count", "total_revenue", "revenue_per_txn",
                          reason.alias("reason"))


# Write and DDL keywords a read-only question may not contain.
FORBIDDEN_KEYWORDS = ("INSERT", "UPDATE", "DELETE", "DROP", "CREATE", "ALTER", "TRUNCATE",
                      "MERGE", "GRANT", "REVOKE", "REPLACE", "CACHE", "REFRESH", "SET")


class RefusedQuery(ValueError):
    pass


def _nodes(plan) -> Iterator:
    """A plan's nodes with those of its subqueries; temporary views are not entered."""
    yield plan
    if plan.getClass().getSimpleName() != "View":
        for inner in (plan.children(), plan.subqueries()):
            for k in range(inner.size()):
                yield from _nodes(inner.apply(k))


def _refuse_writes(spark: SparkSession, sql: str) -> None:
    """Parses without running: a statement that writes or defines anything is refused."""
    gateway = spark.sparkContext._gateway
    logical = "org.apache.spark.sql.catalyst.plans.logical."
    for node in _nodes(spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)):
        if any(is_instance_of(gateway, node, logical + kind) for kind in ("Command", "ParsedStatement")):
            raise RefusedQuery("only SELECT statements are allowed")


def _refuse_other_tables(result: DataFrame, tables: set[str]) -> None:
    """Looks at what every name was resolved to, so text inside quotes or a CTE of
    the same name cannot open a table that was not given."""
    for node in _nodes(result._jdf.queryExecution().analyzed()):
        kind = node.getClass().getSimpleName()
        if kind == "View":
            name = node.desc().identifier()
            if name.database().isDefined() or name.table().lower() not in tables:
                raise RefusedQuery(f"unknown table: {name.table()}")
        elif node.children().isEmpty() and kind not in ("OneRowRelation", "LocalRelation", "Range", "CTERelationRef"):
            raise RefusedQuery("only the given tables may be read")


def run_select(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
               max_rows: int = 500, args: dict | None = None) -> DataFrame:
    """Runs one ad-hoc SELECT over the given named tables with a row cap.

    Refused are statements that do not start with SELECT or WITH, hold a write or
    DDL keyword outside quotes, or read anything but ``tables``: other views,
    catalog tables and files by path. Functions are not restricted.
    """
    text = sql.strip().rstrip(";")
    if not re.match(r"(?is)^\s*(select|with)\b", text):
        raise RefusedQuery("only SELECT statements are allowed")
    words = set(re.findall(r"[A-Za-z_]+", re.sub(r"'[^']*'", "''", text).upper()))
    bad = [k for k in FORBIDDEN_KEYWORDS if k in words]
    if bad:
        raise RefusedQuery(f"forbidden keyword: {bad[0]}")
    _refuse_writes(spark, text)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(text, args or {})
    _refuse_other_tables(result, {t.lower() for t in tables})
    return result.limit(max_rows)
