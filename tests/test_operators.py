"""Operators on small rows built here, odd ones included."""

from datetime import date

import numpy as np
import pandas as pd

from paylake.operators import clean, quality, repair, text


def test_trim_and_invalid_dates(spark):
    df = spark.createDataFrame([(" a ", "2026-02-30"), (None, None), ("b", "2026-01-05"), ("\tc", "05-01-2026")],
                               "s string, d string")
    out = repair.mark_invalid_dates(repair.trim_strings(df), "d").collect()
    assert [r.s for r in out] == ["a", None, "b", "c"]
    assert [r.d for r in out] == ["INVALID_DATE", None, "2026-01-05", "INVALID_DATE"]


def test_impute_median_even_count(spark):
    df = spark.createDataFrame([(1, "10"), (2, "20"), (3, ""), (4, "-5"), (5, "40"), (6, None)],
                               "line_no long, amount string")
    out = {r.line_no: r.amount_value for r in repair.impute_median(df, "amount", tiebreak=["line_no"]).collect()}
    assert float(out[3]) == 15.0 and float(out[6]) == 15.0 and float(out[4]) == -5.0


def test_repair_fields_counts_each_fix(spark):
    df = spark.createDataFrame([(None, "Acme", "25-01-2026"), ("Beta", "x", "2026-01-25")],
                               "merchant_name string, merchant_nm string, transaction_date string")
    out = repair.repair_fields(df, {"merchant_name": "merchant_nm"}, ["transaction_date"]).collect()
    assert [(r.merchant_name, r.transaction_date, r._renamed, r._dates_fixed) for r in out] == [
        ("Acme", "2026-01-25", True, True), ("Beta", "2026-01-25", False, False)]


def test_rule_suite_and_unique(spark):
    df = spark.createDataFrame([("TXN000000001", "5.0", "INR"), ("TXN000000001", "abc", None), (None, "0", "XYZ")],
                               "transaction_id string, amount string, currency string")
    rules = [quality.expect_not_null("transaction_id"), quality.expect_between("amount", 0.01, 10_000_000),
             quality.expect_in_set("currency", ["INR", "USD"]), quality.expect_regex("transaction_id", "TXN[0-9]{9}"),
             quality.expect_length("currency", 3, 3)]
    got = {(r.rule, r.column_name): r.failed_rows for r in
           quality.run_suite(df, rules, unique=[("transaction_id", "critical")]).collect()}
    assert got == {("not_null", "transaction_id"): 1, ("between", "amount"): 2, ("in_set", "currency"): 2,
                   ("regex", "transaction_id"): 1, ("length", "currency"): 1, ("unique", "transaction_id"): 2}


def test_dedup_latest_keeps_one_and_routes_blank_ids(spark):
    rows = [("T1", "10", "COMPLETED", "M1", "C1", "2026-01-01", "UPI", None, "f1", "2026-01-01 00:00:00"),
            ("T1", "10", "FAILED", "M1", "C1", "2026-01-01", "UPI", None, "f2", "2026-01-02 00:00:00"),
            (" T1 ", "11", "completed", "M1", "C1", "2026-01-01", "UPI", None, "f1", "2026-01-01 00:00:00"),
            ("  ", "5", "COMPLETED", None, None, None, None, None, "f1", "2026-01-01 00:00:00"),
            ("T2", "N/A", "COMPLETED", None, None, None, None, None, "f1", "2026-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "transaction_id string, amount string, status string, merchant_id string, "
                               "customer_id string, transaction_date string, payment_method string, "
                               "payment_gateway string, source_file string, landed_at string").withColumn(
        "landed_at", __import__("pyspark.sql.functions", fromlist=["col"]).col("landed_at").cast("timestamp"))
    s = clean.silver(df).collect()
    assert [(r.transaction_id, r.status, r.transaction_date) for r in s] == [("T1", "FAILED", date(2026, 1, 1))]
    first = clean.dedup_first(df).collect()
    assert sorted(r.source_file + (r.transaction_id or "") for r in first) == ["f1  ", "f1T1", "f1T2"]


def test_decision_scoring(spark):
    # made-up decision log for the test
    log = spark.createDataFrame([("PASS", "PASS", 100, 1.5), ("FLAG", "PASS", 50, 2.0)],
                                "predicted string, expected string, tokens long, latency_ms double")
    r = quality.score_decisions(log).collect()[0]
    assert (r.decisions, r.correct, r.total_tokens, r.total_latency_ms) == (2, 1, 150, 3.5)


def test_blocks_of_vectors_meet_once(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 8))
    vectors[300:310] = vectors[0]  # equal neighbours: the smaller id comes first
    emb = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    sims = np.round(unit @ unit.T, 12)
    np.fill_diagonal(sims, -np.inf)
    found = {(r.query_id, r["rank"]): r.vec_id for r in text.vector_search(emb, 3, block_rows=60).collect()}
    assert found == {(q, i + 1): c for q, row in enumerate(np.argsort(-sims, axis=1, kind="stable")[:, :3].tolist()) for i, c in enumerate(row)}

    def sizes(k):
        return lambda pdf: pd.DataFrame({"query_id": [hash(tuple(pdf["vec_id"]))], "vec_id": [len(pdf)], "similarity": [1.0]})

    monkeypatch.setattr(text, "_topk_blocks", sizes)
    sent = [r.vec_id for r in text.vector_search(emb, 3, block_rows=60).collect()]
    assert len(sent) == 10 * 11 / 2 and sum(sent) == 10 * 600
