"""Turns raw documents into training sequences, stage by stage.

Every stage takes what the one before it kept, written as Parquet, and returns
documents again; the last returns the place of every piece of text in a sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.line_dedup import drop_repeated_lines
from paylake.llm.mixing import mix_sources
from paylake.llm.ngram_join import ngram_components
from paylake.llm.packing import pack_documents
from paylake.llm.storage import hold_few_texts, materialise
from paylake.llm.toxicity import score_toxicity
from paylake.sources.tables import read_table

TOXIC_FROM = 0.3


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the toxicity model rejects, with or without a doc_id."""
    hold_few_texts(spark)
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    scores = score_toxicity(whole, read_table(spark, sf_dir, "labels"), F.lit(True), keep="document")
    return scores.where(F.col("score") < TOXIC_FROM).select("document.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; a document left blank by it goes."""
    hold_few_texts(spark)
    cut = drop_repeated_lines(docs).where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near copies: the one with the smallest
    doc_id, and one without a doc_id only where no other is there. Of rows that
    repeat, one stays; a document without words has no copies and stays."""
    hold_few_texts(spark)
    order = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", F.monotonically_increasing_id().alias("row"))
    numbered = materialise(docs.select(order.alias("doc_id"), "text", F.struct("*").alias("document")), "numbered")
    first = ngram_components(numbered).where("doc_id = component_id").select("doc_id")
    return numbered.join(first, "doc_id", "left_semi").select("document.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that large sources weigh less."""
    return mix_sources(docs).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens."""
    hold_few_texts(spark)
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("ngram_join", one_of_each_group),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
