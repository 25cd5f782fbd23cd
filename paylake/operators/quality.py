"""Profiling, validation and drift over landed tables.

Row rules are evaluated together as one array of failed-rule labels per row,
so a whole suite costs one scan; table-level checks are single aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.columns import MONEY, is_blank, iso_date, plain_number, upper_trim
from paylake.operators.ranking import running_totals
from paylake.operators.spread import spread

LANDING_COLUMNS = ("transaction_id", "amount", "status", "merchant_id", "customer_id",
                   "transaction_date", "payment_method", "payment_gateway", "source_file", "landed_at")
KNOWN_STATUSES = ("COMPLETED", "FAILED", "PENDING", "REFUNDED")


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attaches the columns of a one-row aggregate to every row (a broadcast
    lookup on a constant key; the right side is exactly one row)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the labels whose condition is true, in suite order."""
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))


def domain_violations(landing: DataFrame, merchants: DataFrame, as_of: date,
                      upi_limit: float = 100_000) -> DataFrame:
    """One row per (line, failed business rule)."""
    amount = plain_number("amount")
    st = upper_trim("status")
    known = merchants.select("merchant_id").distinct().withColumn("_known", F.lit(True))
    rows = landing.join(known, "merchant_id", "left")
    rules = failed_rules([
        ("upi_over_limit", (upper_trim("payment_method") == "UPI") & (amount > upi_limit)),
        ("future_date", iso_date("transaction_date") > F.lit(as_of)),
        ("unknown_status", st.isNull() | ~st.isin(*KNOWN_STATUSES)),
        ("unknown_merchant", F.col("merchant_id").isNotNull() & F.col("_known").isNull()),
        ("completed_zero", (st == "COMPLETED") & (amount == 0)),
    ])
    return rows.select("transaction_id", "source_file", "landed_at", F.explode(rules).alias("rule"))


def quality_scorecard(landing: DataFrame, columns: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
    """Per landing day: NULL rates, duplicate rate, schema match and a score."""
    keyed = ~is_blank("transaction_id")
    days = landing.withColumn("landed_date", F.to_date("landed_at"))
    ids = days.where(keyed).select("landed_date", F.trim("transaction_id").alias("_id"))
    ids = spread(ids, landing.count(), "landed_date", "_id").distinct().groupBy(F.col("landed_date").alias("_day")).agg(F.count(F.lit(1)).alias("_ids"))
    agg = days.groupBy("landed_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank("transaction_id")).alias("_nid"),
        F.count_if(is_blank("amount")).alias("_namt"),
        F.count_if(is_blank("merchant_id")).alias("_nm"),
        F.count_if(keyed).alias("_keyed"),
        *[F.count(c).alias(f"_c_{c}") for c in columns],
    )
    agg = agg.join(ids, F.col("landed_date").eqNullSafe(F.col("_day")), "left").withColumn("_ids", F.coalesce("_ids", F.lit(0)))
    lines = F.col("lines").cast("double")
    nid, namt, nm = (100.0 * F.col(c) / lines for c in ("_nid", "_namt", "_nm"))
    dup = 100.0 * (F.col("_keyed") - F.col("_ids")) / lines
    match = F.when(F.least(*[F.col(f"_c_{c}") for c in columns]) > 0, 1).otherwise(0)
    score = ((100.0 - (nid + namt + nm) / 3) + (100.0 - dup) + 100.0 * match) / 3
    return agg.select(
        "landed_date", "lines",
        F.round(nid, 2).alias("null_id_pct"), F.round(namt, 2).alias("null_amount_pct"),
        F.round(nm, 2).alias("null_merchant_pct"), F.round(dup, 2).alias("duplicate_pct"),
        match.cast("int").alias("schema_match"), F.round(score, 2).alias("score"),
    )


def value_set_drift(df: DataFrame, is_reference: Column, columns: Sequence[str]) -> DataFrame:
    """Per column: new and vanished values between the reference and current slices."""
    tagged = df.select(is_reference.alias("_ref"), *columns)
    long = tagged.unpivot("_ref", list(columns), "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(
        F.bool_or("_ref").alias("in_ref"), F.bool_or(~F.col("_ref")).alias("in_cur"))
    v = F.col("value").isNotNull()
    per_col = per_value.groupBy("column_name").agg(
        F.count_if(v & F.col("in_cur") & ~F.col("in_ref")).alias("new_values"),
        F.count_if(v & F.col("in_ref") & ~F.col("in_cur")).alias("gone_values"),
    ).withColumn("drifted", (F.col("new_values") + F.col("gone_values")) > 0)
    share = F.count_if("drifted").over(Window.partitionBy()) / F.lit(float(len(columns)))
    return per_col.select("column_name", "drifted", "new_values", "gone_values",
                          share.alias("drift_share"))


def _ks_distance(values: DataFrame) -> DataFrame:
    """Kolmogorov-Smirnov statistic between the reference and current values
    (columns ``v`` double and ``_ref`` boolean), exact, with distributed
    running sums over the distinct values."""
    counts = values.groupBy("v").agg(
        F.count_if("_ref").alias("r"), F.count_if(~F.col("_ref")).alias("c"))
    totals = values.agg(F.count_if("_ref").alias("n_ref"), F.count_if(~F.col("_ref")).alias("n_cur"))
    cum = running_totals(counts, [F.col("v").asc()], ["r", "c"])
    gap = F.abs(F.col("cum_r") / F.col("n_ref") - F.col("cum_c") / F.col("n_cur"))
    d = with_scalars(cum, totals).agg(
        F.max(F.when((F.col("n_ref") > 0) & (F.col("n_cur") > 0), gap)).alias("distance"))
    return d


def _js_distance(df: DataFrame, column: str) -> DataFrame:
    """Jensen-Shannon distance (base 2) between the two slices' frequencies."""
    vals = df.where(F.col(column).isNotNull()).select(F.col(column).alias("value"), "_ref")
    counts = vals.groupBy("value").agg(
        F.count_if("_ref").alias("r"), F.count_if(~F.col("_ref")).alias("c"))
    totals = vals.agg(F.count_if("_ref").alias("n_ref"), F.count_if(~F.col("_ref")).alias("n_cur"))
    x = with_scalars(counts, totals)
    p, q = F.col("r") / F.col("n_ref"), F.col("c") / F.col("n_cur")
    m = (p + q) / 2
    term = F.when(p > 0, 0.5 * p * F.log2(p / m)).otherwise(0.0) + F.when(q > 0, 0.5 * q * F.log2(q / m)).otherwise(0.0)
    return x.agg(
        F.when((F.first("n_ref") > 0) & (F.first("n_cur") > 0), F.sqrt(F.greatest(F.sum(term), F.lit(0.0))))
        .alias("distance"))


def distribution_drift(landing: DataFrame, split: datetime, threshold: float = 0.1,
                       categorical: Sequence[str] = ("status", "payment_method")) -> DataFrame:
    """Per-column drift distance and flag, and a dataset verdict (at least half drifted)."""
    tagged = landing.select((F.col("landed_at") < F.lit(split)).alias("_ref"), "amount", *categorical)
    num = tagged.select(plain_number("amount", "double").alias("v"), "_ref").where(F.col("v").isNotNull())
    parts = [_ks_distance(num).select(F.lit("amount").alias("column_name"), "distance")]
    for c in categorical:
        parts.append(_js_distance(tagged, c).select(F.lit(c).alias("column_name"), "distance"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("drifted", F.coalesce(F.col("distance") >= threshold, F.lit(False)))
    n = 1 + len(categorical)
    dataset = F.count_if("drifted").over(Window.partitionBy()) * 2 >= n
    return out.withColumn("dataset_drift", dataset)


def table_summary(landing: DataFrame, columns: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
    """Long-form one-glance summary: (metric, column_name, value)."""
    amount = plain_number("amount", "double")
    n = len(columns)
    ids = landing.select("transaction_id").where(F.col("transaction_id").isNotNull())
    ids = spread(ids, landing.count(), "transaction_id").distinct().agg(F.count(F.lit(1)).alias("_ids"))
    agg = landing.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in columns],
        F.count_if(amount < 0).alias("negative_amounts"),
        F.count("transaction_id").alias("_keyed"),
        F.min(amount).alias("amount_min"), F.max(amount).alias("amount_max"),
        F.avg(plain_number("amount", "decimal(18,2)")).alias("_mean"),
    )
    agg = with_scalars(agg, ids).withColumn("surplus_keys", F.col("_keyed") - F.col("_ids"))
    rows = F.col("rows").cast("double")
    nulls = sum((F.col(f"_n_{c}") for c in columns), F.lit(0))
    items = [
        ("rows", None, rows),
        ("columns", None, F.lit(float(n))),
        ("completeness_pct", None, F.round(100.0 * (rows * n - nulls) / (rows * n), 2)),
        *[("null_pct", c, F.round(100.0 * F.col(f"_n_{c}") / rows, 2)) for c in columns],
        ("negative_amounts", None, F.col("negative_amounts").cast("double")),
        ("surplus_keys", None, F.col("surplus_keys").cast("double")),
        ("amount_min", None, F.col("amount_min")),
        ("amount_max", None, F.col("amount_max")),
        ("amount_mean", None, F.round(F.col("_mean"), 2).cast("double")),
    ]
    structs = [F.struct(F.lit(m).alias("metric"), F.lit(c).cast("string").alias("column_name"),
                        v.cast("double").alias("value")) for m, c, v in items]
    return agg.select(F.inline(F.array(*structs)))


def check_table(landing: DataFrame) -> DataFrame:
    """Table-level assertions as (check_name, value, status)."""
    amount = plain_number("amount", "double")
    st = F.col("status")
    agg = landing.agg(
        F.count(F.lit(1)).cast("double").alias("row_count"),
        F.count_if(F.col("transaction_id").isNull()).cast("double").alias("missing_id"),
        (F.count("transaction_id") - F.count_distinct("transaction_id")).cast("double").alias("duplicate_id"),
        F.count_if(st.isNotNull() & ~st.isin(*KNOWN_STATUSES)).cast("double").alias("invalid_status"),
        F.min(amount).alias("min_amount"),
        F.avg(amount).alias("mean_amount"),
    )

    def item(name: str, ok: Column) -> Column:
        return F.struct(F.lit(name).alias("check_name"), F.col(name).alias("value"),
                        F.when(F.coalesce(ok, F.lit(False)), "PASS").otherwise("FAIL").alias("status"))

    v = F.col
    return agg.select(F.inline(F.array(
        item("row_count", v("row_count") > 0),
        item("missing_id", v("missing_id") == 0),
        item("duplicate_id", v("duplicate_id") == 0),
        item("invalid_status", v("invalid_status") == 0),
        item("min_amount", v("min_amount") >= 0),
        item("mean_amount", v("mean_amount").between(1, 100_000)),
    )))


def hourly_volume(landing: DataFrame, as_of: datetime, hours: int = 24, busy: int = 1000) -> DataFrame:
    """Every hour of the look-back, empty ones included (the hour grid is
    generated and left-joined, since a GROUP BY never emits an empty hour)."""
    start = as_of - timedelta(hours=hours)
    spark = landing.sparkSession
    grid = spark.range(hours).select(
        (F.lit(start).cast("timestamp") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour_start"))
    rows = landing.where((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(as_of)))
    ok = upper_trim("status") == "COMPLETED"
    agg = rows.groupBy(F.date_trunc("hour", F.col("landed_at").cast("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(ok, plain_number("amount"))).alias("gmv"),
        F.min("landed_at").alias("first_load"),
        F.max("landed_at").alias("last_load"),
    )
    out = grid.join(F.broadcast(agg), "hour_start", "left")
    lines = F.coalesce("lines", F.lit(0)).cast("long")
    return out.select(
        "hour_start", lines.alias("lines"), F.coalesce("gmv", F.lit(0)).cast(MONEY).alias("gmv"),
        F.col("first_load").cast("timestamp").alias("first_load"),
        F.col("last_load").cast("timestamp").alias("last_load"),
        (lines == 0).alias("is_empty"), (lines > busy).alias("is_busy"),
    )


def load_audit(landing: DataFrame, since: datetime, keys: Sequence[str]) -> DataFrame:
    """Lines and value since a time, repeated given keys, newest load."""
    recent = F.col("landed_at") >= F.lit(since)
    totals = landing.agg(
        F.count_if(recent).alias("lines_since"),
        F.coalesce(F.sum(F.when(recent, plain_number("amount"))), F.lit(0)).cast(MONEY).alias("gmv_since"),
        F.max("landed_at").alias("newest_load"),
    )
    repeated = (landing.where(F.col("transaction_id").isin(list(keys)))
                .groupBy("transaction_id").count().where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("keys_repeated")))
    return with_scalars(totals, repeated).select("lines_since", "gmv_since", "keys_repeated", "newest_load")


def approx_daily_uniques(landing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers and merchants per transaction day."""
    d = iso_date("transaction_date")
    return landing.where(d.isNotNull()).groupBy(d.alias("txn_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        F.approx_count_distinct("merchant_id", rsd).cast("double").alias("approx_merchants"),
    )


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, name: str) -> DataFrame:
    """Rows and distinct values of non-NULL child keys with no parent row."""
    keys = parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    c = child.select(F.col(child_col).alias("_k")).where(F.col("_k").isNotNull())
    lost = c.join(keys, "_k", "left_anti")
    return lost.agg(F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("_k").alias("orphan_values")).select(
        F.lit(name).alias("relationship"), "orphan_rows", "orphan_values")


def expect_relationships(pairs: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    out = None
    for name, child, ccol, parent, pcol in pairs:
        part = orphans(child, ccol, parent, pcol, name)
        out = part if out is None else out.unionByName(part)
    return out


def top_values(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """Most frequent non-NULL values per column; ties by value (binary order)."""
    long = df.unpivot([], list(columns), "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("column_name", "rank", "value", "rows")



def compare_profiles(real: DataFrame, candidate: DataFrame, numeric: Sequence[str] = ("amount",),
                     categorical: Sequence[str] = ("status", "payment_method", "merchant_id")) -> DataFrame:
    """Real and candidate copies side by side per column: mean (numeric),
    distinct values, NULL rate and the drift distance (Kolmogorov-Smirnov or
    Jensen-Shannon), with a 0-100 realism score = 100 * (1 - mean distance)
    on every row."""
    tagged = real.select(F.lit(True).alias("_ref"), *numeric, *categorical).unionByName(
        candidate.select(F.lit(False).alias("_ref"), *numeric, *categorical))
    parts = []
    for c in list(numeric) + list(categorical):
        v = plain_number(c, "double") if c in numeric else F.col(c)
        stats = tagged.groupBy("_ref").agg(
            (F.avg(v) if c in numeric else F.lit(None).cast("double")).alias("mean"),
            F.count_distinct(v).alias("distinct"),
            (F.count_if(v.isNull()) / F.count(F.lit(1))).alias("null_rate"))
        wide = stats.agg(
            F.max(F.when(F.col("_ref"), F.col("mean"))).alias("real_mean"),
            F.max(F.when(~F.col("_ref"), F.col("mean"))).alias("candidate_mean"),
            F.max(F.when(F.col("_ref"), F.col("distinct"))).alias("real_distinct"),
            F.max(F.when(~F.col("_ref"), F.col("distinct"))).alias("candidate_distinct"),
            F.max(F.when(F.col("_ref"), F.col("null_rate"))).alias("real_null_rate"),
            F.max(F.when(~F.col("_ref"), F.col("null_rate"))).alias("candidate_null_rate"))
        if c in numeric:
            dist = _ks_distance(tagged.select(v.alias("v"), "_ref").where(F.col("v").isNotNull()))
        else:
            dist = _js_distance(tagged, c)
        parts.append(with_scalars(wide, dist).select(F.lit(c).alias("column_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    score = 100.0 * (1 - F.avg(F.coalesce("distance", F.lit(1.0))).over(Window.partitionBy()))
    return out.withColumn("realism_score", F.round(score, 2))


# ---- row rules as one suite --------------------------------------------------

def expect_not_null(column: str, blank: bool = True, severity: str = "critical"):
    c = F.col(column)
    return ("not_null", column, severity, c.isNull() | (F.trim(c) == "") if blank else c.isNull())


def expect_between(column: str, lo=None, hi=None, severity: str = "critical"):
    v = plain_number(column, "double")
    bad = v.isNull()
    if lo is not None:
        bad = bad | (v < lo)
    if hi is not None:
        bad = bad | (v > hi)
    return ("between", column, severity, bad)


def expect_in_set(column: str, values: Sequence[str], severity: str = "warning"):
    c = F.col(column)
    return ("in_set", column, severity, (c.isNull() | ~c.isin(*values)) if values else F.lit(False))


def expect_regex(column: str, pattern: str, severity: str = "warning"):
    c = F.col(column)
    return ("regex", column, severity, c.isNull() | ~c.rlike(f"^(?:{pattern})"))


def expect_length(column: str, lo: int, hi: int, severity: str = "warning"):
    c = F.col(column)
    return ("length", column, severity, c.isNull() | ~F.length(c).between(lo, hi))


def run_suite(df: DataFrame, rules, unique: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Failed rows per rule in one scan, plus ``expect_unique`` rules (every
    member of a repeated value fails, NULLs equal). An absent column raises."""
    for _, col, _, _ in rules:
        if col not in df.columns:
            raise ValueError(f"rule column {col!r} is absent")
    counts = df.agg(*[F.count_if(F.coalesce(c, F.lit(True))).alias(f"r{i}") for i, (_, _, _, c) in enumerate(rules)])
    items = [F.struct(F.lit(r).alias("rule"), F.lit(col).alias("column_name"), F.lit(s).alias("severity"),
                      F.col(f"r{i}").cast("long").alias("failed_rows")) for i, (r, col, s, _) in enumerate(rules)]
    out = counts.select(F.inline(F.array(*items)))
    for col, sev in unique:
        dup = df.groupBy(col).count().agg(
            F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("long").alias("failed_rows"))
        out = out.unionByName(dup.select(F.lit("unique").alias("rule"), F.lit(col).alias("column_name"),
                                         F.lit(sev).alias("severity"), "failed_rows"))
    return out.withColumn("passed", F.col("failed_rows") == 0)


def score_decisions(log: DataFrame, predicted: str = "predicted", expected: str = "expected",
                    tokens: str = "tokens", latency: str = "latency_ms") -> DataFrame:
    """Correct decisions, total tokens and total latency over a labelled decision log."""
    return log.agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(F.col(predicted) == F.col(expected)).alias("correct"),
        F.coalesce(F.sum(tokens), F.lit(0)).cast("long").alias("total_tokens"),
        F.coalesce(F.sum(latency), F.lit(0)).cast("double").alias("total_latency_ms"),
    )
