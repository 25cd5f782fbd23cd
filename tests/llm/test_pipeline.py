"""All stages of the corpus pipeline on small odd rows made up for the test."""

import os
import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def _rows():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]

    def text(n: int, extra: str = "") -> str:
        return " ".join([*rng.choices(words, k=n), *([extra] if extra else [])]) + "."

    same = text(80)
    clean = [(i, text(60), "en", f"s{i % 2}", i) for i in range(1, 101)]
    # "zlorp" stands for an insult: the made-up labels mark every text that holds it
    toxic = [(i, text(30, "zlorp zlorp zlorp") + text(30, "zlorp zlorp"), "en", "s0", i) for i in range(101, 161)]
    odd = [(None, same, "en", "s0", 0), (None, same, "en", "s0", 0), (200, same, "en", "s0", 0), (200, same, "en", "s0", 0), (201, same + " end", None, None, None),
           (202, None, "en", "s0", 0), (203, "", "en", "s0", 0), (204, "x" * 50_000, "en", "s0", 0), (None, "zlorp zlorp zlorp zlorp", "en", "s0", 0)]
    return [(*r, 0.5, "z") for r in clean + toxic + odd], same


def test_stages_keep_what_they_should(spark, tmp_path):
    rows, same = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, document string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(r[0], int(100 < r[0] <= 160)) for r in rows if r[0] and r[0] <= 160]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    folder, stages = str(tmp_path), dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))

    kept = stages["toxicity"](spark, docs, folder)
    assert kept.columns == docs.columns and kept.where(F.col("text").contains("zlorp")).count() == 0
    assert kept.count() == docs.where(~F.coalesce(F.col("text").contains("zlorp"), F.lit(False))).count()

    single = stages["ngram_join"](spark, docs, folder)
    assert single.columns == docs.columns
    assert [r.doc_id for r in single.where(F.col("text").startswith(same[:-1])).collect()] == [200]
    assert single.count() == docs.count() - 4

    result = corpus_pipeline.run(spark, folder)
    assert result.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0 and result.count() > 50

    nothing = str(tmp_path / "empty")
    docs.limit(0).write.parquet(os.path.join(nothing, "documents.parquet"))
    spark.read.parquet(os.path.join(folder, "labels.parquet")).limit(0).write.parquet(os.path.join(nothing, "labels.parquet"))
    assert corpus_pipeline.run(spark, nothing).count() == 0
