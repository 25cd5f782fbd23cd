"""What jobs leave behind: each output is read back and compared with the result."""

import os

import pytest

from paylake.operators.analytics import RefusedQuery, run_select
from paylake.plans import analytics, quality


def test_ledger_is_written_with_the_rows_each_fix_removed(spark, sf001, tmp_path):
    out = str(tmp_path / "all")
    cleaned = quality.ledger_remediation_run(spark, sf001, out_dir=out)
    removed = {r.fix: r.rows_removed for r in spark.read.json(f"{out}/removed").collect()}
    source = spark.read.parquet(f"{sf001}/ledger_entries.parquet")
    keyed = source.where("trim(transaction_id) != ''")
    assert removed["drop_missing_ids"] == source.count() - keyed.count()
    assert removed["dedup"] == keyed.count() - keyed.select("transaction_id").distinct().count()
    assert sum(removed.values()) == source.count() - spark.read.parquet(f"{out}/ledger").count() == source.count() - cleaned.count()

    some = quality.ledger_remediation_run(spark, sf001, {"drop_future": "APPLY", "dedup": "REJECT"}, str(tmp_path / "some"))
    assert {r.fix for r in spark.read.json(f"{tmp_path}/some/removed").collect()} == {"drop_future"}
    assert some.count() == source.count() - spark.read.json(f"{tmp_path}/some/removed").first().rows_removed
    assert some.where("customer_id = 'GUEST'").count() == source.where("customer_id = 'GUEST'").count()


def test_funnel_is_saved_with_its_run(spark, sf001, tmp_path):
    counts = analytics.run_funnel_counts(spark, sf001, run_id="run-7", out_dir=str(tmp_path)).first().asDict()
    assert spark.read.json(f"{tmp_path}/run-7").first().asDict() == counts | {"run_id": "run-7"}
    assert counts["input_rows"] == spark.read.parquet(f"{sf001}/txn_landing.parquet").count()


@pytest.mark.parametrize("sql", [
    "SELECT 'secret AS (', x FROM secret",
    "SELECT * FROM known WHERE id IN (SELECT x FROM secret)",
    "WITH secret AS (SELECT * FROM secret) SELECT * FROM secret",
    "SELECT * FROM (WITH secret AS (SELECT 1 AS x) SELECT x FROM secret) a JOIN secret b ON a.x = b.x",
    "SELECT (SELECT max(x) FROM secret) AS m FROM known",
    "SELECT * FROM kept_table",
    r"WITH a AS (SELECT '\'' AS q) INSERT INTO kept_table SELECT '\'' FROM a",
    "DROP VIEW known", "SELECT 1; SELECT 2",
])
def test_refused_queries(spark, sql):
    spark.range(3).withColumnRenamed("id", "x").createOrReplaceTempView("secret")
    spark.sql("CREATE TABLE IF NOT EXISTS kept_table (q STRING) USING parquet")
    with pytest.raises(Exception) as refused:
        run_select(spark, sql, {"known": spark.range(5)}).collect()
    assert isinstance(refused.value, RefusedQuery) or "PARSE_SYNTAX_ERROR" in str(refused.value)
    assert spark.table("kept_table").count() == 0


def test_files_by_path_are_refused(spark, sf001):
    with pytest.raises(RefusedQuery):
        run_select(spark, f"SELECT * FROM parquet.`{sf001}/promos.parquet`", {"known": spark.range(5)})


def test_allowed_queries(spark):
    tables = {"known": spark.range(5), "other": spark.range(3, 9)}
    rows = run_select(spark, "WITH a AS (SELECT id FROM Known WHERE id > 0) SELECT 'DROP' AS word, a.id FROM a JOIN other USING (id) WHERE a.id IN (SELECT max(id) FROM known)", tables)
    assert [tuple(r) for r in rows.collect()] == [("DROP", 4)]
    assert run_select(spark, "SELECT * FROM known", tables, max_rows=2).count() == 2
    assert run_select(spark, "SELECT id FROM known WHERE id = :wanted", tables, args={"wanted": 3}).count() == 1
