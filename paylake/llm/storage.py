"""Intermediate results kept as files that every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.sources.sinks import scratch_path


def hold_few_texts(spark: SparkSession) -> None:
    """Texts travel to Python and back in batches of at most 1000 rows and about 8 MB,
    which bounds what a task holds of them, inside and outside the JVM."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the shared folder and reads it back.

    Later steps start from these files, so a lost executor costs only the step
    in hand, and a result that several steps use is computed once.
    """
    path = scratch_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
