"""Churn forecasts and fraud screening, on given tables and on rows made up for the tests."""

import math
import os
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from paylake.operators import churn, fraud
from paylake.plans import analytics

AS_OF = date(2026, 3, 18)


def _days(lines):
    days = defaultdict(set)
    for r in lines:
        try:
            if r.customer_id is not None and r.transaction_date and len(r.transaction_date) == 10 and r.transaction_date.isascii():
                days[r.customer_id].add(date.fromisoformat(r.transaction_date))
        except ValueError:
            pass
    return days


def _stayed_away(days, on):
    return {c: not any(on <= d < on + timedelta(14) for d in ds) for c, ds in days.items() if min(ds) < on}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_churn_beats_a_constant(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    days = _days(spark.read.parquet(f"{path}/txn_landing.parquet").select("customer_id", "transaction_date").collect())
    found = analytics.churn_prediction(spark, path).collect()
    assert len(found) == len({r.customer_id for r in found}) and {r.customer_id: r.churned for r in found} == _stayed_away(days, AS_OF)
    before = _stayed_away(days, AS_OF - timedelta(14))
    constant = sum(before.values()) / len(before)

    def loss(pairs):
        return -sum(math.log(p if churned else 1 - p) for p, churned in pairs) / len(found)

    assert loss((r.churn_probability, r.churned) for r in found) < 0.98 * loss((constant, r.churned) for r in found)


def test_later_lines_never_change_a_forecast(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/txn_landing.parquet").where(F.crc32("customer_id") % 4 == 0)
    later = lines.where(F.col("transaction_date") < "2026-03-01").withColumn("transaction_date", F.lit("2026-03-20"))
    earlier = lines.where(F.col("transaction_date") < "2026-03-18")
    forecasts = [{r.customer_id: r.churn_probability for r in churn.predict_churn(x, AS_OF).collect()} for x in (lines, earlier, lines.unionByName(later))]
    for other in forecasts[1:]:
        assert other.keys() == forecasts[0].keys() and all(abs(other[c] - p) < 1e-6 for c, p in forecasts[0].items())


def test_churn_without_examples(spark):
    rows = [("a", "2026-03-17"), ("a", "2026-03-18"), ("b", "2026-03-16"), ("b", "2026-3-1"), (None, "2026-03-01"), ("c", "2026-03-19")]
    lines = spark.createDataFrame(rows, "customer_id string, transaction_date string")
    assert {tuple(r) for r in churn.predict_churn(lines, AS_OF).collect()} == {("a", 0.5, False), ("b", 0.5, True)}
    assert churn.predict_churn(lines.limit(0), AS_OF).count() == 0


def test_reasons_of_suspicious_transactions(spark):
    quiet = [(f"q{d}", 100.0, "COMPLETED", "m1", "calm", date(2026, 1, d), "CARD") for d in range(1, 11)]
    busy = [(f"b{k}", 50.0, "FAILED" if k < 2 else "COMPLETED", "m1", "busy", date(2026, 1, 5), "CARD") for k in range(5)]
    rows = [*quiet, *busy, ("dear", 900.0, "COMPLETED", "m1", "calm", date(2026, 1, 11), "CARD"), ("upi", 200_000.0, "PENDING", "gone", "nobody", date(2026, 1, 1), " upi "),
            ("early", 5.0, "COMPLETED", "m1", "new", date(2026, 1, 1), None), ("blank", 5.0, None, None, None, None, None)]
    transactions = spark.createDataFrame([(i, a, s, m, c, d, p) for i, a, s, m, c, d, p in rows], "transaction_id string, amount double, status string, merchant_id string, customer_id string, transaction_date date, payment_method string")
    customers = spark.createDataFrame([(c, date(2025, 1, 1), True, "verified ") for c in ("calm", "busy")] + [("new", date(2026, 1, 2), False, None)], "customer_id string, signup_date date, is_active boolean, kyc_status string")
    merchants = spark.createDataFrame([("m1",)], "merchant_id string")
    found = {r.transaction_id: r for r in fraud.screen(transactions, customers, merchants).collect()}
    assert {i: (r.severity, r.reason) for i, r in found.items()} == {
        "dear": ("MEDIUM", "amount far above the customer's mean"),
        "upi": ("HIGH", "amount above the UPI limit; unknown customer; unknown merchant; large amount without verified identity"),
        "early": ("MEDIUM", "transaction before signup; closed account"),
        **{f"b{k}": ("HIGH", "unusually busy day; repeated failures") for k in range(5)},
    }
    assert {i: r.legitimate_customers_blocked for i, r in found.items()} == {"dear": 2, "upi": 0, "early": 1, **{f"b{k}": 1 for k in range(5)}}


def test_blocked_customers_at_every_threshold(spark, sf001):
    scored = fraud.score_transactions(
        analytics._silver(spark, sf001), spark.read.parquet(f"{sf001}/customer_master.parquet"), spark.read.parquet(f"{sf001}/merchant_master.parquet")
    ).cache()
    rows = scored.collect()
    curve = {r.threshold: tuple(r)[1:] for r in fraud.blocking_costs(scored).collect()}
    assert set(curve) == {r.score for r in rows}
    for threshold, counts in curve.items():
        blocked = [r for r in rows if r.score >= threshold]
        people = {r.customer_id: r.legitimate for r in blocked if r.customer_id is not None}
        assert counts == (len(blocked), len(people), sum(people.values()))
    assert 0 < sum(r.severity is not None for r in rows) < 0.2 * len(rows)
