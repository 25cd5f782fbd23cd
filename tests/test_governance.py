"""Relationships against plain sets, and what is left after an erasure."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paylake.operators import erasure, relations
from paylake.plans import governance
from paylake.session import checkpoint_dir
from tests.conftest import data_root


def _texts(root, name):
    df = pd.read_parquet(os.path.join(root, f"{name}.parquet"))
    columns = {c: [v for v in df[c] if isinstance(v, str) and v.strip()] for c in df.columns if df[c].map(lambda v: isinstance(v, str)).any()}
    return {(name, c): v for c, v in columns.items() if v}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_relationships_match_plain_sets(spark, dataset):
    root = os.path.join(data_root(), dataset)
    columns = {k: v for name in governance.RELATED for k, v in _texts(root, name).items()}
    sets = {k: set(v) for k, v in columns.items()}
    wanted = set()
    for child, rows in columns.items():
        for parent, keys in sets.items():
            found = sum(v in keys for v in rows) if child[0] != parent[0] and 10 * len(keys) >= 9 * len(columns[parent]) else 0
            if found and 10 * found >= 9 * len(rows):
                wanted.add((*child, *parent, len(rows), found / len(rows), len(sets[child] - keys)))
    assert {tuple(r) for r in governance.relationship_discovery(spark, root).collect()} == wanted
    assert wanted


def test_relationships_of_small_tables(spark):
    a = spark.createDataFrame([("x", " "), ("y", ""), ("z", None)], "id string, `odd.name` string")
    b = spark.createDataFrame([("x",)] * 9 + [("q",)], "ref string")
    assert [tuple(r) for r in relations.find_relationships({"a": a, "b": b}).collect()] == [("b", "ref", "a", "id", 10, 0.9, 1)]
    assert relations.find_relationships({"a": a.limit(0), "b": b}).count() == 0


def test_relationships_leave_no_copy_of_the_values(spark):
    def kept():
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(checkpoint_dir(spark).removeprefix("file:")) for f in files)

    ids = spark.range(50_000).select(F.sha2(F.col("id").cast("string"), 256).alias("id"))
    before = kept()
    found = relations.find_relationships({"a": ids, "b": ids.withColumnRenamed("id", "ref")})
    assert {tuple(r) for r in found.collect()} == {("a", "id", "b", "ref", 50_000, 1.0, 0), ("b", "ref", "a", "id", 50_000, 1.0, 0)}
    assert kept() - before < 200_000


def test_erased_customers_keep_their_transactions(spark, odd):
    folder, counts = governance.erased_warehouse(spark, odd)
    gone = {r[0] for r in spark.read.parquet(f"{odd}/customer_master.parquet").where("NOT is_active").select("customer_id").collect()}
    aliases = {}
    for r in counts.collect():
        old, new = (spark.read.parquet(f"{p}/{r.table_name}.parquet").toPandas() for p in (odd, folder))
        hit = old.customer_id.isin(gone)
        assert (r.rows_before, r.rows_erased, r.rows_after, r.customers_erased) == (len(old), hit.sum(), len(new), old.customer_id[hit].nunique())
        assert not new.customer_id.isin(gone).any() and list(old.columns) == list(new.columns)
        if r.table_name == "customer_master":
            assert len(new) == (~hit).sum()
            continue
        rest = [c for c in old.columns if c != "customer_id"]
        assert sorted(map(repr, old[rest].itertuples(index=False))) == sorted(map(repr, new[rest].itertuples(index=False)))
        sizes = [sorted(t.customer_id.value_counts()) for t in (old, new)]
        assert sizes[0] == sizes[1]
        aliases[r.table_name] = {c for c in new.customer_id.dropna() if c.startswith("erased-")}
    assert aliases["txn_landing"] & aliases["promos"]  # one alias for all tables
    again = governance.erased_warehouse(spark, folder, spark.createDataFrame([(c,) for c in gone], "customer_id string"))[1]
    assert {r.rows_erased for r in again.collect()} == {0}


def test_no_table_is_replaced_while_a_customer_is_left(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "customer_id string, n int")
    asked = spark.createDataFrame([("a",), (None,)], "customer_id string")
    erase = erasure.erase
    monkeypatch.setattr(erasure, "erase", lambda df, aliases, drop: erase(df, aliases, drop) if drop else df)
    with pytest.raises(erasure.ErasureIncomplete) as error:
        erasure.erase_customers(spark, asked, {"people": rows}, {"sales": rows})
    assert all(spark.read.parquet(f"{error.value.warehouse}/{name}.parquet").count() == 3 for name in ("people", "sales"))
