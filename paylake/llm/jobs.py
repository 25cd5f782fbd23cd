"""Corpus jobs over a table folder, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.disclosure import disclosure_digest, find_disclosures
from paylake.llm.exact_dedup import exact_copies
from paylake.llm.language import identify_language
from paylake.llm.line_dedup import drop_repeated_lines
from paylake.llm.mixing import mix_sources
from paylake.llm.ngram_join import ngram_components
from paylake.llm.packing import pack_documents
from paylake.llm.quality import score_quality
from paylake.llm.token_counts import count_tokens
from paylake.llm.toxicity import score_toxicity
from paylake.llm.vector_links import vector_links
from paylake.sources.tables import read_table


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups documents that share at least 80% of their five-word shingles."""
    return ngram_components(read_table(spark, sf_dir, "documents"), width=5, percent=80)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document for toxicity; a quarter of the labels is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = score_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document for quality; a third of the labels is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups documents with the same text and names the one to keep."""
    return exact_copies(read_table(spark, sf_dir, "documents"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A corpus of the same size in which large sources weigh less."""
    return mix_sources(read_table(spark, sf_dir, "documents"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Greedy word-piece counts of every document."""
    return count_tokens(read_table(spark, sf_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return drop_repeated_lines(read_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places every document in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), capacity=1024)


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups vectors whose cosine is 0.9 or more."""
    return vector_links(read_table(spark, sf_dir, "embeddings"), least=0.9)


def documents_with_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds personal data, or words that reveal it."""
    return disclosure_digest(find_disclosures(read_table(spark, sf_dir, "documents")))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Names the language of every document; a third of the labels is held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return identify_language(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
