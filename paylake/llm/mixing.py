"""Mixes the sources of a corpus to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.shingles import mix
from paylake.llm.storage import materialise

_STEP = 16.0  # larger means are drawn as a sum of draws with means up to this


def poisson_counts(keys: np.ndarray, means: np.ndarray) -> np.ndarray:
    """One Poisson number for every key, by inverting the distribution at a
    uniform number that the key alone decides."""
    counts = np.zeros(len(keys), np.int64)
    draws = np.ceil(means / _STEP).astype(np.int64)
    for i in range(int(draws.max(initial=0))):
        at = np.flatnonzero(draws > i)
        mean = means[at] / draws[at]
        uniform = (mix(keys[at].view(np.uint64) + np.uint64(i)) >> np.uint64(11)) * 2.0**-53
        chance = np.exp(-mean)
        reached = chance.copy()
        k = 0
        while len(at):
            more = (uniform >= reached) & (chance > 0)
            at, uniform, mean, chance, reached = at[more], uniform[more], mean[more], chance[more], reached[more]
            k += 1
            counts[at] += 1
            chance = chance * mean / k
            reached = reached + chance
    return counts


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None, amount: float) -> DataFrame:
    """(source, rate): how often a document of each source is to occur on average.

    A source's size is its characters, and one for the end of each document.
    Without ``weights``, sources weigh in with the square root of their size,
    which lifts small ones without silencing large ones.
    """
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double")
    sizes = docs.groupBy("source").agg(size.alias("size"))
    if weights is None:
        weight = F.sqrt("size")
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map().cast("map<string,double>")
        weight = F.coalesce(named[F.col("source")].cast("double"), F.lit(0.0))
    sizes = materialise(sizes.withColumn("weight", weight), "sources")
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.lit(float(amount)) * F.col("weight") * F.col("all_size") / F.col("all_weight") / F.col("size")
    return materialise(sizes.crossJoin(total).select("source", F.coalesce(F.when(F.col("all_weight") > 0, rate), F.lit(0.0)).alias("rate")), "rates")


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, amount: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeats or leaves out documents so that every source gets its share of
    the text, in random order over the whole result.

    A document of a source with rate r occurs k times, k drawn from a Poisson
    distribution with mean r; the draw depends on ``seed`` and ``doc_id`` only,
    so a repeated run gives the same mixture. ``amount`` is the expected size of
    the result against the input. Returns the columns of ``docs`` and ``copy``,
    from 1 (an input column of that name is replaced).

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Null sources form one
    source, which only the default weights include; sources that ``weights``
    does not name are left out. Rows that repeat a ``doc_id`` get equal counts.
    """
    rates = source_rates(docs, weights, amount)

    @F.pandas_udf("long")
    def times(key: pd.Series, rate: pd.Series) -> pd.Series:
        return pd.Series(poisson_counts(key.to_numpy(np.int64), rate.to_numpy(np.float64)))

    # The rates are a small table in a file by now: Spark broadcasts it if its size allows, and else joins by shuffle.
    kept = docs.drop("copy")
    rows = kept.select(F.struct("*").alias("doc"), F.col("source").alias("of"), F.xxhash64(F.lit(seed), "doc_id").alias("key"))
    counted = rows.join(rates, F.col("of").eqNullSafe(rates.source)).select("doc", "key", times("key", "rate").alias("n")).where("n > 0")
    copies = counted.select("doc", "key", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))
    place = F.xxhash64("key", "copy", F.lit("place"))
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("doc.*", "copy")
