"""Text jobs: keyword scoring of documents, exact nearest neighbours over
embeddings, and batched enrichment by a caller-supplied model."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def query_words(query: str, min_len: int = 5) -> list[str]:
    """Lower-cased whitespace-separated words longer than four characters; repeats kept."""
    return [w for w in query.lower().split() if len(w) >= min_len]


def keyword_search(docs: DataFrame, queries: Sequence[str], snippet: int = 300) -> DataFrame:
    """Score = number of the query's longer words (repeats counted) found as
    case-insensitive substrings of the document. The query list is a small
    parameter, so each query's words become a literal array evaluated per
    document; no document is paired with anything."""
    low = F.lower(F.col("text"))
    scores = []
    for i, q in enumerate(queries, start=1):
        words = query_words(q)
        arr = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
        score = F.aggregate(arr, F.lit(0), lambda acc, w: acc + F.when(F.instr(low, w) > 0, 1).otherwise(0))
        scores.append(F.struct(F.lit(i).alias("query_id"), F.coalesce(score, F.lit(0)).alias("score")))
    out = docs.select("doc_id", "text", F.inline(F.array(*scores)))
    return out.where(F.col("score") > 0).select(
        F.col("query_id").cast("int"), "doc_id", F.col("score").cast("int"),
        F.substring("text", 1, snippet).alias("snippet"))


def _topk_blocks(k: int, chunk: int = 64):
    """Top k between the two blocks of a group, for the vectors of both."""
    def unit(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        block = block.sort_values("vec_id", kind="stable")
        m = np.vstack(block["embedding"].to_numpy()).astype(np.float64)
        m /= np.linalg.norm(m, axis=1, keepdims=True)
        finite = ~np.isnan(m).any(axis=1)
        return block["vec_id"].to_numpy()[finite], m[finite]

    def nearest(sims: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per row the columns of its largest values and these values, best first;
        the first of equal ones wins. Overwrites what it has found."""
        rows = np.arange(len(sims))
        for _ in range(min(k, sims.shape[1])):
            best = sims.argmax(axis=1)
            yield best, sims[rows, best]
            sims[rows, best] = -np.inf

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, same in pdf.groupby("_dim"):
            sides = [unit(side) for _, side in same.groupby("block")]
            if pdf["lo"].iat[0] == pdf["hi"].iat[0]:
                sides *= 2  # a block against itself: its vectors are asked once
                turns = [sides]
            else:
                turns = [sides, sides[::-1]] if len(sides) == 2 else []
            for (qids, qm), (cids, cm) in turns:
                for at in range(0, len(qids), chunk):
                    ids = qids[at : at + chunk]
                    sims = qm[at : at + chunk] @ cm.T
                    if qids is cids:
                        sims[ids[:, None] == cids] = -np.inf
                    for best, value in nearest(sims):
                        found = np.isfinite(value)
                        out.append((ids[found], cids[best[found]], value[found]))
        columns = map(np.concatenate, zip(*out)) if out else ([], [], [])
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "similarity"), columns)))

    return run


def vector_search(emb: DataFrame, k: int = 3, block_rows: int = 8192) -> DataFrame:
    """Exact k nearest neighbours by cosine for every vector.

    Vectors are hashed into blocks; every unordered pair of blocks is one group,
    so a task holds at most two blocks. It compares them in matrix products of
    few rows and keeps the top k of each vector of both. The winners of all
    groups are then merged. Vectors that are NULL, empty, contain NULL or have
    zero norm take no part; lengths must match.
    """
    arr = F.col("embedding")
    ok = emb.where(arr.isNotNull() & (F.size(arr) > 0) & ~F.exists(arr, lambda x: x.isNull()))
    ok = ok.withColumn("_dim", F.size(arr)).where(
        F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")) > 0)
    ok = ok.select("vec_id", "embedding", "_dim")
    n = ok.count()
    # A small table is still shared among all cores.
    cores = emb.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(n / block_rows), min(math.ceil(math.sqrt(2 * cores)), math.ceil(n / 1024)), 1)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    placed = ok.select("*", block).select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    groups = placed.select("vec_id", "embedding", "_dim", "block", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"))
    pairs = groups.repartition(min(blocks * (blocks + 1) // 2, 16 * cores), "lo", "hi").groupBy("lo", "hi").applyInPandas(
        _topk_blocks(k), "query_id long, vec_id long, similarity double")
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("vec_id").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "similarity")


def lead_sentence_model(texts: pd.Series) -> pd.Series:
    """Stand-in model: the leading sentence, or the whole text where none ends."""
    def one(t):
        ends = [i for i in map(t.find, (". ", "! ", "? ", "\n")) if i >= 0]
        return t[: min(ends) + 1].strip() if ends else t.strip()

    return texts.map(one)


def _answers(model: Callable[[pd.Series], pd.Series], texts: pd.Series) -> list[tuple[str | None, str | None]]:
    """(output, error) per text. A batch that fails is halved until the texts that
    cause it stand alone, so one bad text costs few further calls."""
    try:
        return [(None if o is None else str(o), None) for o in model(texts)]
    except Exception as exc:
        if len(texts) == 1:
            return [(None, f"{type(exc).__name__}: {exc}")]
        half = len(texts) // 2
        return _answers(model, texts.iloc[:half]) + _answers(model, texts.iloc[half:])


def model_enrich(df: DataFrame, column: str, model: Callable[[pd.Series], pd.Series],
                 key: str = "doc_id") -> DataFrame:
    """Runs ``model`` over ``column`` in Arrow batches: (key, output, error).
    Rows without text never reach the model; their error is ``no text``."""
    def run(batches):
        for pdf in batches:
            given = pdf[column].notna()
            answers = iter(_answers(model, pdf.loc[given, column]) if given.any() else [])
            rows = [next(answers) if has else (None, "no text") for has in given]
            yield pd.DataFrame({key: pdf[key], "output": [o for o, _ in rows], "error": [e for _, e in rows]})

    return df.select(key, column).mapInPandas(run, f"{key} long, output string, error string")
