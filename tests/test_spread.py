"""Large tables are dealt out to as many tasks as their rows need."""

import pytest
from pyspark.sql import functions as F

from paylake.operators import clean, quality, spread
from paylake.plans import analytics


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)


def lines(spark):
    """300 lines of one day; 50 of them repeat an ID."""
    return spark.range(300).selectExpr(
        "concat('T', id % 250) AS transaction_id", "'10.50' AS amount", "'COMPLETED' AS status", "concat('M', id % 3) AS merchant_id",
        "concat('C', id % 90) AS customer_id", "'2026-03-20' AS transaction_date", "'UPI' AS payment_method", "'G' AS payment_gateway",
        "'f' AS source_file", "timestamp_seconds(1773964800 + id) AS landed_at")


def tasks(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_first_arrivals_use_more_tasks(spark, small_tasks):
    first = clean.dedup_first(lines(spark))
    assert tasks(first) > 8
    assert first.count() == 250
    assert first.agg(F.max("landed_at").cast("long")).first()[0] == 1773964800 + 249


def test_silver_uses_more_tasks(spark, small_tasks):
    latest = clean.silver(lines(spark))
    assert tasks(latest) > 8
    assert latest.count() == 250
    assert latest.agg(F.min("landed_at").cast("long")).first()[0] == 1773964800 + 50


def test_cutoff_keeps_the_tasks(spark, small_tasks, scratch_dir):
    lines(spark).write.parquet(f"{scratch_dir}/txn_landing.parquet")
    after = analytics.transactions_after_cutoff(spark, scratch_dir)
    assert tasks(after) > 8
    assert after.count() == 250


def test_cutoff_sorts_no_whole_file_split(spark, monkeypatch, scratch_dir, capsys):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 100)  # fewer tasks than shuffle partitions
    lines(spark).coalesce(1).write.parquet(f"{scratch_dir}/txn_landing.parquet")
    after = analytics.transactions_after_cutoff(spark, scratch_dir)
    after.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan[plan.index("REPARTITION_BY_NUM"):]
    assert after.count() == 250


def test_an_id_of_many_lines_is_cut_down_where_it_is_read(spark, small_tasks, capsys):
    """200 of 500 lines repeat one ID; they must not meet in one task."""
    often = lines(spark).limit(200).withColumn("transaction_id", F.lit("T7"))
    landing = lines(spark).unionByName(often)
    for dedup, landed_at in ((clean.silver, 257), (clean.dedup_first, 0)):
        kept = dedup(landing)
        kept.explain()
        plan = capsys.readouterr().out
        assert "WindowGroupLimit" in plan[plan.index("REPARTITION_BY_NUM"):]
        assert kept.count() == 250
        assert kept.where("transaction_id = 'T7'").select(F.col("landed_at").cast("long")).first()[0] == 1773964800 + landed_at


def test_scorecard_uses_more_tasks(spark, small_tasks, capsys):
    card = quality.quality_scorecard(lines(spark))
    card.explain()
    assert ", 30), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert [(r.lines, r.duplicate_pct) for r in card.collect()] == [(300, 16.67)]


def test_summary_uses_more_tasks(spark, small_tasks, capsys):
    summary = quality.table_summary(lines(spark))
    summary.explain()
    assert ", 30), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert summary.where("metric = 'surplus_keys'").first().value == 50
