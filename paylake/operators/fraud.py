"""Fraud screening: scores every transaction against its customer's own habits and
against the master tables, and shows what a blocking threshold would cost.

Habits are windows over days, not over transactions: a customer's transactions are
first added up by day, so however busy an account is, a window holds at most one
row for each of its days.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.columns import upper_trim
from paylake.session import cut_lineage


@dataclass(frozen=True)
class Limits:
    """What counts as unusual. Points of all signals add up, to 100 at most."""

    history_days: int = 30
    busy_day: int = 4  # transactions on one day, and
    busier: float = 3.0  # so many times the customer's usual day
    failures: int = 2  # failed payments on the same day or the day before
    dearer: float = 8.0  # times the mean amount of the days before
    past_transactions: int = 5  # needed before amounts are compared
    large: float = 50_000.0
    upi_limit: float = 100_000.0


POINTS = {
    "amount above the UPI limit": 60,
    "amount far above the customer's mean": 40,
    "unusually busy day": 35,
    "repeated failures": 35,
    "unknown customer": 30,
    "unknown merchant": 30,
    "large amount without verified identity": 30,
    "transaction before signup": 30,
    "closed account": 20,
}
SEVERITIES = (("HIGH", 70), ("MEDIUM", 40), ("LOW", 20))


def _habits(transactions: DataFrame, limits: Limits) -> DataFrame:
    """(customer_id, transaction_date): the day's count, failures up to that day,
    and the number and value of transactions over the days before."""
    daily = transactions.where("customer_id is not null and transaction_date is not null").groupBy("customer_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("today"), F.sum("amount").alias("value"), F.count(F.when(F.col("status") == "FAILED", 1)).alias("failed")
    )
    number = F.datediff("transaction_date", F.lit("1970-01-01"))
    days = Window.partitionBy("customer_id").orderBy(number)
    before = days.rangeBetween(-limits.history_days, -1)
    return daily.select(
        "customer_id", "transaction_date", "today", F.sum("failed").over(days.rangeBetween(-1, 0)).alias("failures"),
        F.sum("today").over(before).alias("past"), F.sum("value").over(before).alias("past_value"), F.count(F.lit(1)).over(before).alias("past_days"),
    )


def score_transactions(transactions: DataFrame, customers: DataFrame, merchants: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Adds ``score`` (0 to 100), ``severity`` (NULL below 20 points), ``reason`` and
    ``legitimate`` to typed transactions, one row each.

    ``legitimate`` marks a customer with an active account and a verified identity.
    A transaction without customer or date is judged by the other signals alone.
    """
    people = customers.select("customer_id", F.lit(True).alias("known_customer"), "signup_date", "is_active", (upper_trim("kyc_status") == "VERIFIED").alias("verified"))
    shops = merchants.select("merchant_id", F.lit(True).alias("known_merchant"))
    rows = transactions.join(_habits(transactions, limits), ["customer_id", "transaction_date"], "left").join(people, "customer_id", "left").join(shops, "merchant_id", "left")
    amount, verified = F.col("amount"), F.coalesce("verified", F.lit(False))
    signals: dict[str, Column] = {
        "amount above the UPI limit": (upper_trim("payment_method") == "UPI") & (amount > limits.upi_limit),
        "amount far above the customer's mean": (F.col("past") >= limits.past_transactions) & (amount * F.col("past") > limits.dearer * F.col("past_value")),
        "unusually busy day": (F.col("today") >= limits.busy_day) & (F.col("today") * F.coalesce("past_days", F.lit(0)) >= limits.busier * F.coalesce("past", F.lit(0))),
        "repeated failures": F.col("failures") >= limits.failures,
        "unknown customer": F.col("customer_id").isNotNull() & F.col("known_customer").isNull(),
        "unknown merchant": F.col("merchant_id").isNotNull() & F.col("known_merchant").isNull(),
        "large amount without verified identity": (amount > limits.large) & ~verified,
        "transaction before signup": F.col("transaction_date") < F.col("signup_date"),
        "closed account": ~F.col("is_active"),
    }
    found = F.array_compact(F.array(*[F.when(signals[name], F.struct(F.lit(name).alias("name"), F.lit(points).alias("points"))) for name, points in POINTS.items()]))
    rows = rows.withColumn("signals", found).withColumn("score", F.least(F.lit(100), F.aggregate("signals", F.lit(0), lambda total, s: total + s.points)))
    severity = F.coalesce(*[F.when(F.col("score") >= least, F.lit(name)) for name, least in SEVERITIES])
    return rows.select(
        *transactions.columns, "score", severity.alias("severity"), F.array_join(F.transform("signals", lambda s: s.getField("name")), "; ").alias("reason"),
        (verified & F.coalesce("is_active", F.lit(False))).alias("legitimate"),
    )


def blocking_costs(scored: DataFrame) -> DataFrame:
    """For each threshold that occurs: how many transactions and customers it would
    block, and how many of those customers are legitimate.

    A customer is blocked by the highest score of any transaction. Customers are
    counted per score, so the running totals go over 101 rows at most."""
    customers = scored.where("customer_id is not null").groupBy("customer_id").agg(F.max("score").alias("threshold"), F.max("legitimate").alias("legitimate"))
    blocked = customers.groupBy("threshold").agg(F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("legitimate"), 1)).alias("legitimate"))
    transactions = scored.groupBy(F.col("score").alias("threshold")).agg(F.count(F.lit(1)).alias("transactions"))
    down = Window.orderBy(F.desc("threshold"))
    each = transactions.join(blocked, "threshold", "left").fillna(0)
    return each.select("threshold", *[F.sum(c).over(down).alias(f"blocked_{c}") for c in ("transactions", "customers", "legitimate")])


def screen(transactions: DataFrame, customers: DataFrame, merchants: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Suspicious transactions with severity and reason, each with the number of
    legitimate customers who would be blocked were its score the threshold."""
    scored = cut_lineage(score_transactions(transactions, customers, merchants, limits))
    costs = blocking_costs(scored).select(F.col("threshold").alias("score"), F.col("blocked_legitimate").alias("legitimate_customers_blocked"))
    suspicious = scored.where("severity is not null").select("transaction_id", "customer_id", "merchant_id", "transaction_date", "amount", "status", "score", "severity", "reason")
    return suspicious.join(F.broadcast(costs), "score").select(*suspicious.columns, "legitimate_customers_blocked")  # at most 101 rows
