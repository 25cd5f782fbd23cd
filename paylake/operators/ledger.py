"""Repair of the dirty ledger and the downstream measures that show the
revenue effect of each fix. Every fix is a pure transform: ``when`` stands
for UPDATE and ``filter`` for DELETE, with NULL-safe predicates so a row whose
rule evaluates to NULL is kept, as a DELETE would keep it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from paylake.functions.columns import MONEY, is_blank, money_sum, sum_if
from paylake.operators.clean import dedup_latest
from paylake.sources.sinks import scratch_path

LEDGER_COLUMNS = ("transaction_id", "customer_id", "merchant_name", "transaction_amount",
                  "transaction_timestamp", "transaction_type", "source_system", "payment_method", "region")
# Timestamp layouts the ledger's sources write, tried in order.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm", "dd-MM-yyyy")
FUTURE_LIMIT = "2099-01-01 00:00:00"


def ledger_metrics(df: DataFrame, amount: str = "transaction_amount", kind: str = "transaction_type") -> DataFrame:
    """Gross, refunds, purchases, chargebacks, net and large amounts in one pass."""
    a, t = F.col(amount), F.col(kind)
    gross = (a > 0) & (t.isNull() | t.isin("PURCHASE", "SUCCESS"))
    refund = (a < 0) | (t == "REFUND")
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        sum_if(gross, amount).alias("gross"),
        F.count_if(F.coalesce(refund, F.lit(False))).alias("refund_count"),
        sum_if(refund, amount).alias("refund_value"),
        F.count_if(t == "PURCHASE").alias("purchase_count"),
        F.count_if(t == "CHARGEBACK").alias("chargeback_count"),
        sum_if(t == "CHARGEBACK", amount).alias("chargeback_value"),
        money_sum(amount).alias("net"),
        F.count_if(F.abs(a) > 100_000).alias("large_count"),
    )


def anomaly_census(df: DataFrame) -> DataFrame:
    """Counts of the ledger's known defects; the total leaves out negatives."""
    name, ts = F.col("merchant_name"), F.col("transaction_timestamp")
    year = F.substring(ts, 1, 4).try_cast("int")
    bad_ts = (F.coalesce(year >= 2099, F.lit(False)) | ts.contains("/")
              | ((F.length(ts) == 10) & ts.contains("-")))
    letters = name.rlike("[A-Za-z]")
    odd = name.isNotNull() & (
        (letters & ((name == F.upper(name)) | (name == F.lower(name))))
        | (name != F.trim(name))
        | name.rlike("Inc|Ltd|Subscription|Rides|Delivery")
    )
    agg = df.agg(
        (F.count("transaction_id") - F.count_distinct("transaction_id")).alias("surplus_ids"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_ids"),
        F.count_if(name.isNull()).alias("null_merchants"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
        F.count_if(F.col("transaction_amount") < 0).alias("negatives"),
        F.count_if(F.coalesce(bad_ts, F.lit(False))).alias("bad_timestamps"),
        F.count_if(F.coalesce(odd, F.lit(False))).alias("odd_names"),
    )
    total = sum((F.col(c) for c in ("surplus_ids", "null_ids", "null_merchants", "null_customers",
                                     "bad_timestamps", "odd_names")), F.lit(0))
    return agg.withColumn("total", total.cast("long"))


def flag_outliers(df: DataFrame, amount: str = "transaction_amount", factor: float = 3) -> DataFrame:
    """Rows above ``factor`` times the mean amount (mean over all rows)."""
    from paylake.operators.quality import with_scalars

    mean = df.agg((F.avg(F.col(amount).cast("double")) * factor).alias("threshold"))
    return with_scalars(df, mean).where(F.col(amount) > F.col("threshold"))


def drop_outliers(df: DataFrame, amount: str = "transaction_amount", limit: float = 100_000) -> DataFrame:
    """Deletes rows whose absolute amount exceeds ``limit``; NULL amounts stay."""
    return df.where(F.coalesce(F.abs(F.col(amount)) <= limit, F.lit(True)))


def drop_missing_keys(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    return df.where(~is_blank(key))


def fill_defaults(df: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    defaults = defaults or {"merchant_name": "UNKNOWN", "customer_id": "GUEST"}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def parse_timestamp(c: str | Column, formats: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats])


def normalize_timestamps(df: DataFrame, column: str = "transaction_timestamp") -> DataFrame:
    """Rewrites the alternative layouts as ``yyyy-MM-dd HH:mm:ss``; others stay."""
    c = F.col(column)
    alt = F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in TIMESTAMP_FORMATS[1:]])
    shaped = c.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}\z") | c.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z")
    return df.withColumn(column, F.when(shaped & alt.isNotNull(), F.date_format(alt, "yyyy-MM-dd HH:mm:ss")).otherwise(c))


def drop_future(df: DataFrame, column: str = "transaction_timestamp", limit: str = FUTURE_LIMIT) -> DataFrame:
    """Deletes rows parsed at or after ``limit``; unparseable and NULL stay."""
    ts = parse_timestamp(column)
    return df.where(F.coalesce(ts < F.lit(limit).cast("timestamp"), F.lit(True)))


def dedup_ledger(df: DataFrame, by_parsed_time: bool = True) -> DataFrame:
    """One row per ID: latest timestamp (parsed, or as text), ties by the
    greatest amount and then the remaining columns."""
    ts = parse_timestamp("transaction_timestamp") if by_parsed_time else F.col("transaction_timestamp")
    rest = [c for c in LEDGER_COLUMNS if c not in ("transaction_id", "transaction_amount", "transaction_timestamp")]
    order = [ts.desc_nulls_last(), F.col("transaction_amount").desc_nulls_last()]
    if by_parsed_time:
        order.append(F.col("transaction_timestamp").desc_nulls_last())
    order += [F.col(c).desc_nulls_last() for c in rest]
    return dedup_latest(df, "transaction_id", order)


def canonicalize_names(df: DataFrame, brands: DataFrame, column: str = "merchant_name") -> DataFrame:
    """Replaces a name by the first brand (ascending) that its trimmed,
    upper-cased form starts with; otherwise the name is only trimmed.

    Candidate prefixes are generated for the (few) distinct brand lengths and
    equi-joined against the brand list, so no row is compared with
    every brand. The rows must carry a unique ``transaction_id``.
    """
    b = brands.select(F.upper(F.trim("merchant_name")).alias("_brand")).where(
        F.col("_brand").isNotNull() & (F.col("_brand") != "")).distinct()
    lengths = sorted({r[0] for r in b.select(F.length("_brand")).distinct().collect()})
    name = F.upper(F.trim(F.col(column)))
    cands = df.select("transaction_id", F.explode(F.array(*[F.lit(n) for n in lengths] or [F.lit(0)])).alias("_n"),
                      name.alias("_u"))
    cands = cands.where(F.length("_u") >= F.col("_n")).select(
        "transaction_id", F.col("_u").substr(F.lit(1), F.col("_n")).alias("_brand"))
    best = cands.join(b, "_brand").groupBy("transaction_id").agg(F.min("_brand").alias("_best"))
    out = df.join(best, "transaction_id", "left")
    return out.withColumn(column, F.coalesce(F.col("_best"), F.trim(F.col(column)))).drop("_best")


def reclassify_negatives(df: DataFrame, mode: str = "reclassify") -> DataFrame:
    """``reclassify``: negatives keep their sign and become REFUND unless typed
    REFUND, CHARGEBACK or NULL. ``abs``: the sign is flipped (inflates revenue)."""
    a, t = F.col("transaction_amount"), F.col("transaction_type")
    if mode == "abs":
        return df.withColumn("transaction_amount", F.abs(a).cast(MONEY))
    relabel = (a < 0) & t.isNotNull() & ~t.isin("REFUND", "CHARGEBACK")
    return df.withColumn("transaction_type", F.when(F.coalesce(relabel, F.lit(False)), F.lit("REFUND")).otherwise(t))


# Fixes in the order the remediation applies them.
FIX_ORDER = ("drop_missing_ids", "dedup", "fill_defaults", "normalize_timestamps",
             "drop_future", "canonicalize_names", "reclassify_negatives")
ROW_FIXES = ("drop_missing_ids", "dedup", "drop_future")


def apply_treatment(ledger: DataFrame, merchants: DataFrame, decisions: dict[str, str] | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Rebuilds a trusted ledger applying only fixes marked APPLY, in the fixed
    order; REJECT and INVESTIGATE do nothing. Rows are flagged CLEANED.

    Also returns how many rows each applied fix removed, counted on the way. The
    rows left are written once, as name matching reads them twice."""
    decisions = decisions or {f: "APPLY" for f in FIX_ORDER}
    steps = {
        "drop_missing_ids": drop_missing_keys,
        "dedup": dedup_ledger,
        "fill_defaults": fill_defaults,
        "normalize_timestamps": normalize_timestamps,
        "drop_future": drop_future,
        "canonicalize_names": lambda d: canonicalize_names(d, merchants),
        "reclassify_negatives": reclassify_negatives,
    }
    count = F.count(F.lit(1)).alias("rows")
    counts = [("", Observation())]
    out = ledger.observe(counts[0][1], count)
    for fix in FIX_ORDER:
        if fix == "canonicalize_names":  # the fixes that remove rows come before it
            path = scratch_path(ledger.sparkSession, "remediation")
            out.write.parquet(path)
            out = ledger.sparkSession.read.schema(out.schema).parquet(path)
        if decisions.get(fix, "REJECT") == "APPLY":
            out = steps[fix](out)
            if fix in ROW_FIXES:
                counts.append((fix, Observation()))
                out = out.observe(counts[-1][1], count)
    rows = [(fix, seen.get["rows"]) for fix, seen in counts]
    removed = {fix: before - after for (_, before), (fix, after) in zip(rows, rows[1:])}
    return out.select(*LEDGER_COLUMNS, F.lit("CLEANED").alias("status")), removed


def treatment_plans(ledger: DataFrame) -> dict[str, DataFrame]:
    """Raw, naively fixed (signs flipped) and safely fixed (reclassified) ledgers."""
    base = dedup_ledger(drop_missing_keys(ledger), by_parsed_time=False)
    return {"raw": ledger, "naive": reclassify_negatives(base, "abs"), "safe": reclassify_negatives(base)}


def compare_treatments(plans: dict[str, DataFrame]) -> DataFrame:
    """The same measures per plan, side by side (one tagged union, one group-by)."""
    tagged = None
    for name, df in plans.items():
        t = df.select(F.lit(name).alias("plan"), "transaction_amount", "transaction_type")
        tagged = t if tagged is None else tagged.unionByName(t)
    a, t = F.col("transaction_amount"), F.col("transaction_type")
    gross = (a > 0) & (t.isNull() | t.isin("PURCHASE", "SUCCESS"))
    return tagged.groupBy("plan").agg(
        F.count(F.lit(1)).alias("rows"),
        sum_if(gross, "transaction_amount").alias("gross"),
        sum_if((a < 0) | (t == "REFUND"), "transaction_amount").alias("refund_value"),
        money_sum("transaction_amount").alias("net"),
        F.count_if(F.abs(a) > 100_000).alias("large_count"),
    )
