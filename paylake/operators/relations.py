"""How undocumented tables join: columns whose values are found in another table's key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.session import cut_lineage
from paylake.sources.sinks import remove_own_folder, scratch_path

LEAST_PERCENT = 90  # of a key's rows that are distinct, and of a column's rows that are found


def column_values(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """(column, value, n) for every text column, in one scan of each table; ``column``
    is its place in ``columns``. Null, empty and blank values don't count."""
    parts = []
    for name, df in tables.items():
        texts = [F.col(f"`{c}`").alias(str(i)) for i, (table, c) in enumerate(columns) if table == name]
        if texts:
            cells = df.select(*texts).unpivot([], None, "column", "value")
            # Most values start with a visible character; only the others need the pattern.
            parts.append(cells.where((F.col("value") >= "!") | ~F.col("value").rlike(r"^\s*\z")))
    counted = reduce(DataFrame.unionByName, parts).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumn("column", F.col("column").cast("int"))


def find_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per child column and the key column of another table that holds at
    least 90% of the child's rows.

    Distinct values are counted once and kept in a folder of this run. Then one join
    compares every pair of columns, and a frequent value is a single row by then.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(name, c) for name, df in tables.items() for c, kind in df.dtypes if kind == "string"]
    folder = scratch_path(spark, "column_values")
    column_values(tables, columns).write.parquet(folder)
    values = spark.read.parquet(folder)
    # One row per column of the schema, however large the tables are.
    totals = cut_lineage(values.groupBy("column").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct")))
    keys = totals.where(F.col("distinct") * 100 >= F.col("rows") * LEAST_PERCENT).select("column")
    parents = values.join(F.broadcast(keys), "column", "left_semi").select(F.col("column").alias("parent"), "value")
    met = values.join(parents, "value").where("column <> parent")
    found = cut_lineage(met.groupBy("column", "parent").agg(F.sum("n").alias("found"), F.count(F.lit(1)).alias("found_values")))
    remove_own_folder(spark, folder)
    names = F.array(*[F.struct(F.lit(table).alias("table"), F.lit(c).alias("column")) for table, c in columns])
    named = found.join(F.broadcast(totals), "column").withColumns({"child": F.get(names, "column"), "parent": F.get(names, "parent")})
    return named.where((F.col("child.table") != F.col("parent.table")) & (F.col("found") * 100 >= F.col("rows") * LEAST_PERCENT)).select(
        F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
        F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"), F.col("rows").alias("child_rows"),
        (F.col("found").cast("double") / F.col("rows")).alias("coverage"), (F.col("distinct") - F.col("found_values")).alias("missing_values"),
    )
