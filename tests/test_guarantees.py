"""What writes, ranks, masks and guards promise, on small rows made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paylake.operators import analytics, clean, privacy, ranking, text
from paylake.plans import delivery, quality, workforce
from paylake.sources import sinks


def test_ranks_are_gapless_with_more_columns(spark):
    rows = spark.range(400_000).select("id", F.pmod(F.xxhash64("id"), F.lit(5000)).alias("v"), F.repeat(F.lit("x"), 20).alias("extra"))
    ranked = ranking.global_rank(rows, [F.col("v").desc(), F.col("id")], partitions=8)
    n, distinct, low, high = ranked.agg(F.count("rank"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert (n, distinct, low, high) == (400_000, 400_000, 1, 400_000)
    totals = ranking.running_totals(rows.withColumn("one", F.lit(1)), [F.col("v"), F.col("id")], ["one"], partitions=8)
    assert totals.agg(F.count_distinct("cum_one"), F.max("cum_one")).first() == (400_000, 400_000)
    assert ranking.exact_median(rows, "id").first()[0] == pytest.approx(199_999.5)


def test_upsert_moves_the_only_row_of_a_partition(spark, scratch_dir):
    path = os.path.join(scratch_dir, "fact")
    schema = "k string, day date, at int"
    day = dt.date(2026, 1, 1)
    first = spark.createDataFrame([("a", day, 1), ("b", day.replace(day=2), 1), ("c", None, 1)], schema)
    later = spark.createDataFrame([("a", day.replace(day=3), 2), ("c", day, 2)], schema)
    for rows in (first, later, later):
        sinks.incremental_upsert(spark, rows, path, "k", "at", "day")
    found = sorted((r.k, r.day.day, r["at"]) for r in spark.read.parquet(path).collect())
    assert found == [("a", 3, 2), ("b", 2, 1), ("c", 1, 2)]


def test_upsert_writes_rows_once(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "fact")
    schema = "k string, day int, at int"
    sinks.incremental_upsert(spark, spark.createDataFrame([("a", 1, 1), ("b", 1, 1), ("c", 2, 1)], schema), path, "k", "at", "day")
    untouched = os.listdir(f"{path}/day=2")
    read, overwrite = [], sinks.overwrite_partitions
    monkeypatch.setattr(sinks, "overwrite_partitions", lambda df, *args: (read.extend(df.inputFiles()), overwrite(df, *args)))
    done = sinks.incremental_upsert(spark, spark.createDataFrame([("a", 3, 2)], schema), path, "k", "at", "day")
    assert done == {"inserted": 1, "rewritten_partitions": 2}
    assert os.listdir(f"{path}/day=2") == untouched
    assert read and all("/fact/day=" in f for f in read)  # straight from the table, not from a second copy
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("k", "day", "at").collect()) == [("a", 3, 2), ("b", 1, 1), ("c", 2, 1)]


def test_upsert_that_stopped_halfway_is_made_good(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "fact")
    schema = "k string, day int, at int"
    sinks.incremental_upsert(spark, spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], schema), path, "k", "at", "day")
    later = spark.createDataFrame([("a", 1, 1), ("b", 1, 2), ("c", 2, 2)], schema)
    overwrite = sinks.overwrite_partitions

    def stop_after_one(df, *args):
        overwrite(df.where("day = 1"), *args)
        raise OSError("executor lost")

    monkeypatch.setattr(sinks, "overwrite_partitions", stop_after_one)
    with pytest.raises(OSError):
        sinks.incremental_upsert(spark, later, path, "k", "at", "day")
    monkeypatch.setattr(sinks, "overwrite_partitions", overwrite)
    assert sinks.incremental_upsert(spark, later, path, "k", "at", "day")["inserted"] == 2
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("k", "day", "at").collect()) == [("a", 1, 1), ("b", 1, 2), ("c", 2, 2)]
    assert sinks.incremental_upsert(spark, later, path, "k", "at", "day")["inserted"] == 0


def test_one_bad_text_marks_only_itself(spark):
    def model(texts):
        if texts.isna().any() or (texts == "bad").any():
            raise ValueError("cannot read this")
        return texts.str.upper()

    rows = [(i, t) for i, t in enumerate([None, "a", "bad", "", None, "b", "c"])]
    found = text.model_enrich(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "text", model)
    answers = {r.doc_id: (r.output, r.error) for r in found.collect()}
    assert answers == {
        0: (None, "no text"), 1: ("A", None), 2: (None, "ValueError: cannot read this"), 3: ("", None), 4: (None, "no text"), 5: ("B", None), 6: ("C", None),
    }


def test_two_quarantine_runs_of_a_day_keep_both(spark, scratch_dir):
    for run in ("one", "two"):
        sinks.write_quarantine(spark.createDataFrame([(run,)], "v string"), scratch_dir + "/q", F.lit("bad"), F.lit("file"), dt.datetime(2026, 1, 1), run)
    assert {r.v for r in spark.read.option("header", True).csv(scratch_dir + "/q").collect()} == {"one", "two"}


def test_json_batches_return_unreadable_files(spark, scratch_dir):
    for name, body in {"a": '[{"x": 1}, {"x": 2}]', "b": '{"x": 3}', "broken": '{"x": '}.items():
        with open(f"{scratch_dir}/{name}.json", "w") as f:
            f.write(body)
    schema = spark.createDataFrame([], "x int").schema
    rows, broken = sinks.read_json_batches(spark, scratch_dir, schema)
    assert rows.count() == 3 and broken.count() == 1 and schema.names == ["x"]


def test_amounts_compare_before_rounding(spark):
    rows = spark.createDataFrame([("1", "-0.001"), ("2", "0.004"), ("3", "-1"), ("4", "0")], "transaction_id string, amount string")
    assert {r.txn_id for r in clean.valid_lines(rows).collect()} == {"2", "4"}
    assert {r.txn_id for r in clean.valid_lines(rows, strict=True).collect()} == {"2"}


def test_masking_replaces_every_character(spark):
    values = ["ABCDE1234F", "zz99##", "A"]
    rows = spark.createDataFrame([(v, f"{v}{i}") for v in values for i in range(40)], "v string, key string")
    masked = rows.select("v", privacy._token_chars(F.col("v"), F.sha2("key", 256)).alias("t")).collect()
    assert all(len(r.v) == len(r.t) and all(a.upper() != b for a, b in zip(r.v, r.t, strict=True)) for r in masked)


def test_empty_columns_have_match_rates(spark):
    found = privacy.detect_pii(spark.createDataFrame([(None, "a@b.example")], "none string, mail string")).collect()
    assert {r.match_rate for r in found if r.column_name == "none"} == {0.0}


@pytest.mark.parametrize("sql", ["SELECT * FROM known, secret", "SELECT * FROM `secret`", "SELECT * FROM known WHERE x IN (SELECT x FROM secret)"])
def test_select_refuses_unknown_tables(spark, sql):
    spark.range(1).createOrReplaceTempView("secret")
    known = {"known": spark.createDataFrame([(1,)], "x int")}
    with pytest.raises(analytics.RefusedQuery):
        analytics.run_select(spark, sql, known)
    assert analytics.run_select(spark, "WITH a AS (SELECT x FROM known) SELECT * FROM a", known).count() == 1


def test_delivery_marts_agree_with_their_records(spark, odd):
    records = spark.read.parquet(f"{odd}/delivery_records.parquet")
    orders = records.where("kind = 'ORDER'")
    fact = delivery.delivery_fact(spark, odd)
    assert fact.count() == fact.select("order_id").distinct().count() == orders.select("record_id").distinct().count()
    assert fact.where("food_rating is null").isEmpty()
    behaviour = delivery.user_order_behaviour(spark, odd)
    assert behaviour.agg(F.sum("orders")).first()[0] == fact.where("user_id is not null").count()
    users = delivery.user_dimension(spark, odd)
    assert users.count() == records.where("kind = 'USER'").select("record_id").distinct().count()


def test_staff_marts_agree_with_their_records(spark, odd):
    staff = spark.read.parquet(f"{odd}/workforce.parquet").toPandas()
    heads = workforce.workforce_headcount(spark, odd).toPandas()
    assert heads.heads.sum() == (~(staff.hire_date > dt.date(2026, 3, 31))).sum()
    assert workforce.people_dimension(spark, odd).count() == len(staff)
    records = spark.read.parquet(f"{odd}/staff_records.parquet").toPandas()
    paid = records[(records.kind == "PAYROLL") & records.employee_id.isin(staff.employee_id)]
    ledger = workforce.payroll_ledger(spark, odd).toPandas()
    assert len(ledger) == paid.record_id.nunique()
    terms = records[records.kind == "TERMS"]
    for line in ledger[ledger.payment_date.notna()].head(40).itertuples():
        due = terms[(terms.employee_id == line.employee_id) & (terms.effective_from <= line.payment_date)]
        newest = set(due[due.effective_from == due.effective_from.max()].grade_band)
        assert line.effective_grade in newest or (line.effective_grade is None and len(newest - {None}) < max(1, len(newest)))


def test_decisions_are_scored_once(spark, odd):
    log = spark.read.parquet(f"{odd}/decision_log.parquet").toPandas().drop_duplicates("decision_id")
    right = (log.predicted.str.strip().str.upper() == log.expected) & log.expected.notna()
    found = quality.decision_scoring(spark, odd).toPandas()
    assert found.decisions.sum() == len(log) and found.correct.sum() == right.sum()
