"""Forecast of customers who are about to leave.

The model learns from the past as it stood on earlier days: who was active before
such a day, and who of them then stayed away. The same view of the past, taken on
the day of the forecast, gives every customer a probability.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.columns import iso_date
from paylake.session import cut_lineage

SPANS = (3, 7, 14, 28)  # days back over which active days are counted
_FEATURES = ("idle", "known", "rate", "gap", *(f"active_{n}" for n in SPANS))


def active_days(lines: DataFrame) -> DataFrame:
    """(customer_id, day): the days on which a customer had any transaction, by
    dates written exactly as yyyy-MM-dd."""
    return lines.select("customer_id", iso_date("transaction_date").alias("day")).where("customer_id is not null and day is not null").distinct()


def _as_known_on(days: DataFrame, on: date, horizon: int) -> DataFrame:
    """Every customer active before ``on``, as seen that morning, and whether they
    then stayed away for ``horizon`` days."""
    before, ahead = F.col("day") < F.lit(on), F.datediff("day", F.lit(on))
    past = F.when(before, F.col("day"))
    seen = days.where(ahead < horizon).groupBy("customer_id").agg(
        F.datediff(F.lit(on), F.max(past)).alias("last"), F.datediff(F.lit(on), F.min(past)).alias("first"), F.count(past).alias("n"),
        *[F.count(F.when(before & (-ahead <= s), 1)).alias(f"active_{s}") for s in SPANS],
        (F.count(F.when(~before, 1)) == 0).alias("churned"),
    ).where("n > 0")
    gap = F.col("first") / F.col("n")  # days between active days, were they spread evenly
    return seen.select(
        "customer_id", "churned", F.log1p("last").alias("idle"), F.log1p("first").alias("known"), F.log1p("n").alias("rate"),
        F.log1p(F.col("last") / gap).alias("gap"), *[F.log1p(f"active_{s}").alias(f"active_{s}") for s in SPANS],
    )


def predict_churn(lines: DataFrame, as_of: date, horizon: int = 14, views: int = 1) -> DataFrame:
    """(customer_id, churn_probability, churned) for every customer active before
    ``as_of``: the chance of no transaction on the ``horizon`` days from then on,
    and what happened.

    A logistic regression learns from ``views`` earlier mornings, a week apart, the
    last of them ``horizon`` days before ``as_of``; it never sees a later line.
    All customers take part. Probabilities keep a distance of 1 / (n + 2) from 0
    and 1, n being the examples; without any example they are 0.5.
    """
    days = cut_lineage(active_days(lines))
    mornings = [as_of - timedelta(days=horizon + 7 * k) for k in range(views)]
    examples = _as_known_on(days, mornings[0], horizon)
    for morning in mornings[1:]:
        examples = examples.unionByName(_as_known_on(days, morning, horizon))
    now = _as_known_on(days, as_of, horizon)
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    examples = cut_lineage(assembler.transform(examples).select("features", F.col("churned").cast("double").alias("label")))
    n, share = examples.agg(F.count(F.lit(1)), F.avg("label")).first()
    if not n or share in (0.0, 1.0):
        chance = F.lit(0.5 if not n else share)
    else:
        now = LogisticRegression(regParam=1e-4, maxIter=50).fit(examples).transform(assembler.transform(now))
        chance = vector_to_array("probability")[1]
    edge = 1 / (n + 2)
    return now.select("customer_id", F.least(F.greatest(chance, F.lit(edge)), F.lit(1 - edge)).alias("churn_probability"), "churned")
