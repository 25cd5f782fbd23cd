"""Validation, drift and monitoring jobs over the landed lines, and the
ledger repair jobs. ``*_SQL`` constants state the same results in DuckDB SQL."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions import sqltext as q
from paylake.operators import ledger, quality
from paylake.plans.defaults import AS_OF, HOURLY_AS_OF, LOAD_SINCE, SPLIT_TS
from paylake.sources.sinks import scratch_path
from paylake.sources.tables import read_table

AS_OF_SQL = f"DATE '{AS_OF.isoformat()}'"
SPLIT_SQL = f"TIMESTAMP '{SPLIT_TS:%Y-%m-%d %H:%M:%S}'"
# Transaction IDs whose repeated landing the post-load audit checks by default.
AUDIT_KEYS = ("TXN000000001", "TXN000000002", "TXN000001034", "TXN000023648", "TXN000016648")


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_landing")


def domain_violations(spark: SparkSession, root: str, as_of: date = AS_OF,
                      upi_limit: float = 100_000) -> DataFrame:
    """Every business impossibility in the landed lines, one row per rule hit."""
    return quality.domain_violations(_landing(spark, root), read_table(spark, root, "merchant_master"),
                                     as_of, upi_limit)


DOMAIN_VIOLATIONS_SQL = f"""
WITH l AS (SELECT *, {q.num('amount')} AS amt, upper(trim(status)) AS st,
                  merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchant_master) AS unknown_m
           FROM txn_landing)
SELECT transaction_id, source_file, landed_at, 'upi_over_limit' AS rule FROM l
 WHERE upper(trim(payment_method)) = 'UPI' AND amt > 100000
UNION ALL SELECT transaction_id, source_file, landed_at, 'future_date' FROM l
 WHERE {q.iso_date('transaction_date')} > {AS_OF_SQL}
UNION ALL SELECT transaction_id, source_file, landed_at, 'unknown_status' FROM l
 WHERE st IS NULL OR st NOT IN ('COMPLETED', 'FAILED', 'PENDING', 'REFUNDED')
UNION ALL SELECT transaction_id, source_file, landed_at, 'unknown_merchant' FROM l WHERE unknown_m
UNION ALL SELECT transaction_id, source_file, landed_at, 'completed_zero' FROM l
 WHERE st = 'COMPLETED' AND amt = 0
"""


def daily_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: NULL rates, duplicate rate, schema match, score."""
    return quality.quality_scorecard(_landing(spark, root))


_COLS = quality.LANDING_COLUMNS
DAILY_QUALITY_SCORECARD_SQL = f"""
WITH a AS (
  SELECT CAST(landed_at AS DATE) AS landed_date, count(*) AS lines,
         count(*) FILTER (WHERE {q.blank('transaction_id')}) AS nid,
         count(*) FILTER (WHERE {q.blank('amount')}) AS namt,
         count(*) FILTER (WHERE {q.blank('merchant_id')}) AS nm,
         count(*) FILTER (WHERE NOT {q.blank('transaction_id')}) AS keyed,
         count(DISTINCT CASE WHEN NOT {q.blank('transaction_id')} THEN trim(transaction_id) END) AS ids,
         CASE WHEN least({', '.join(f'count({c})' for c in _COLS)}) > 0 THEN 1 ELSE 0 END AS m
  FROM txn_landing GROUP BY 1),
b AS (SELECT *, 100.0 * nid / lines AS p1, 100.0 * namt / lines AS p2, 100.0 * nm / lines AS p3,
             100.0 * (keyed - ids) / lines AS dup FROM a)
SELECT landed_date, lines, round(p1, 2) AS null_id_pct, round(p2, 2) AS null_amount_pct,
       round(p3, 2) AS null_merchant_pct, round(dup, 2) AS duplicate_pct, CAST(m AS INTEGER) AS schema_match,
       round(((100.0 - (p1 + p2 + p3) / 3) + (100.0 - dup) + 100.0 * m) / 3, 2) AS score
FROM b
"""

DRIFT_COLUMNS = ("status", "payment_method", "payment_gateway", "merchant_id")


def value_set_drift(spark: SparkSession, root: str, split: datetime = SPLIT_TS,
                    columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """New and vanished categorical values between lines landed before and after ``split``."""
    landing = _landing(spark, root)
    return quality.value_set_drift(landing, F.col("landed_at") < F.lit(split), columns)


VALUE_SET_DRIFT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, (n + g) > 0 AS drifted, n AS new_values, g AS gone_values, d / 4.0 AS drift_share
FROM (SELECT (SELECT count(*) FROM (SELECT DISTINCT {c} FROM txn_landing WHERE landed_at >= {SPLIT_SQL} AND {c} IS NOT NULL
                                    EXCEPT SELECT DISTINCT {c} FROM txn_landing WHERE landed_at < {SPLIT_SQL})) AS n,
             (SELECT count(*) FROM (SELECT DISTINCT {c} FROM txn_landing WHERE landed_at < {SPLIT_SQL} AND {c} IS NOT NULL
                                    EXCEPT SELECT DISTINCT {c} FROM txn_landing WHERE landed_at >= {SPLIT_SQL})) AS g,
             ({' + '.join(f'''(SELECT CASE WHEN EXISTS (SELECT {x} FROM txn_landing WHERE landed_at >= {SPLIT_SQL} AND {x} IS NOT NULL
                     EXCEPT SELECT {x} FROM txn_landing WHERE landed_at < {SPLIT_SQL})
                  OR EXISTS (SELECT {x} FROM txn_landing WHERE landed_at < {SPLIT_SQL} AND {x} IS NOT NULL
                     EXCEPT SELECT {x} FROM txn_landing WHERE landed_at >= {SPLIT_SQL}) THEN 1 ELSE 0 END)''' for x in DRIFT_COLUMNS)}) AS d)"""
    for c in DRIFT_COLUMNS
)


def distribution_drift(spark: SparkSession, root: str, split: datetime = SPLIT_TS) -> DataFrame:
    """Kolmogorov-Smirnov and Jensen-Shannon drift between two landing slices."""
    return quality.distribution_drift(_landing(spark, root), split)


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Long-form one-glance summary of the landed lines."""
    return quality.table_summary(_landing(spark, root))


def _summary_sql() -> str:
    n = len(_COLS)
    nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _COLS)
    amt = q.num("amount", "DOUBLE")
    parts = [
        "SELECT 'rows' AS metric, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS DOUBLE) AS value FROM txn_landing",
        f"SELECT 'columns', NULL, {float(n)}",
        f"SELECT 'completeness_pct', NULL, round(100.0 * (count(*) * {n} - ({nulls})) / (count(*) * {n}), 2) FROM txn_landing",
        *[f"SELECT 'null_pct', '{c}', round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 2) FROM txn_landing"
          for c in _COLS],
        f"SELECT 'negative_amounts', NULL, CAST(count(*) FILTER (WHERE {amt} < 0) AS DOUBLE) FROM txn_landing",
        "SELECT 'surplus_keys', NULL, CAST(count(transaction_id) - count(DISTINCT transaction_id) AS DOUBLE) FROM txn_landing",
        f"SELECT 'amount_min', NULL, min({amt}) FROM txn_landing",
        f"SELECT 'amount_max', NULL, max({amt}) FROM txn_landing",
        f"SELECT 'amount_mean', NULL, {q.rhu(q.cents('sum(' + q.num('amount') + ')'), 'count(' + q.num('amount') + ')', mult=1, num_scale=2)} FROM txn_landing",
    ]
    return "\nUNION ALL\n".join(parts)


TABLE_SUMMARY_SQL = _summary_sql()


def table_checks(spark: SparkSession, root: str) -> DataFrame:
    """Table-level assertions over the landed lines."""
    return quality.check_table(_landing(spark, root))


_AMT = q.num("amount", "DOUBLE")
TABLE_CHECKS_SQL = f"""
WITH a AS (SELECT CAST(count(*) AS DOUBLE) AS row_count,
                  CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS DOUBLE) AS missing_id,
                  CAST(count(transaction_id) - count(DISTINCT transaction_id) AS DOUBLE) AS duplicate_id,
                  CAST(count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('COMPLETED','FAILED','PENDING','REFUNDED')) AS DOUBLE) AS invalid_status,
                  min({_AMT}) AS min_amount, avg({_AMT}) AS mean_amount FROM txn_landing)
SELECT 'row_count' AS check_name, row_count AS value, CASE WHEN row_count > 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM a
UNION ALL SELECT 'missing_id', missing_id, CASE WHEN missing_id = 0 THEN 'PASS' ELSE 'FAIL' END FROM a
UNION ALL SELECT 'duplicate_id', duplicate_id, CASE WHEN duplicate_id = 0 THEN 'PASS' ELSE 'FAIL' END FROM a
UNION ALL SELECT 'invalid_status', invalid_status, CASE WHEN invalid_status = 0 THEN 'PASS' ELSE 'FAIL' END FROM a
UNION ALL SELECT 'min_amount', min_amount, CASE WHEN min_amount >= 0 THEN 'PASS' ELSE 'FAIL' END FROM a
UNION ALL SELECT 'mean_amount', mean_amount, CASE WHEN mean_amount BETWEEN 1 AND 100000 THEN 'PASS' ELSE 'FAIL' END FROM a
"""


def hourly_volume(spark: SparkSession, root: str, as_of: datetime = HOURLY_AS_OF,
                  hours: int = 24, busy: int = 1000) -> DataFrame:
    """Per hour of the look-back: lines, completed value, first and last load."""
    return quality.hourly_volume(_landing(spark, root), as_of, hours, busy)


_H = f"TIMESTAMP '{HOURLY_AS_OF:%Y-%m-%d %H:%M:%S}'"
HOURLY_VOLUME_SQL = f"""
WITH g AS (SELECT {_H} - INTERVAL 24 HOUR + i * INTERVAL 1 HOUR AS hour_start FROM range(24) t(i)),
a AS (SELECT date_trunc('hour', landed_at) AS hour_start, count(*) AS lines,
             sum({q.num('amount')}) FILTER (WHERE upper(trim(status)) = 'COMPLETED') AS gmv,
             min(landed_at) AS first_load, max(landed_at) AS last_load
      FROM txn_landing WHERE landed_at >= {_H} - INTERVAL 24 HOUR AND landed_at < {_H} GROUP BY 1)
SELECT g.hour_start, coalesce(a.lines, 0) AS lines, CAST(coalesce(a.gmv, 0) AS DECIMAL(18,2)) AS gmv,
       a.first_load, a.last_load, coalesce(a.lines, 0) = 0 AS is_empty, coalesce(a.lines, 0) > 1000 AS is_busy
FROM g LEFT JOIN a USING (hour_start)
"""


def load_audit(spark: SparkSession, root: str, since: datetime = LOAD_SINCE,
               keys: Sequence[str] = AUDIT_KEYS) -> DataFrame:
    """Post-load check: lines and value since a time, repeated keys, newest load."""
    return quality.load_audit(_landing(spark, root), since, keys)


_S = f"TIMESTAMP '{LOAD_SINCE:%Y-%m-%d %H:%M:%S}'"
LOAD_AUDIT_SQL = f"""
SELECT count(*) FILTER (WHERE landed_at >= {_S}) AS lines_since,
       CAST(coalesce(sum({q.num('amount')}) FILTER (WHERE landed_at >= {_S}), 0) AS DECIMAL(18,2)) AS gmv_since,
       (SELECT count(*) FROM (SELECT transaction_id FROM txn_landing
                              WHERE transaction_id IN ({', '.join(f"'{k}'" for k in AUDIT_KEYS)})
                              GROUP BY transaction_id HAVING count(*) > 1)) AS keys_repeated,
       max(landed_at) AS newest_load
FROM txn_landing
"""


def approx_daily_uniques(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers and merchants per transaction day."""
    return quality.approx_daily_uniques(_landing(spark, root))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL foreign keys without a parent row across the payments tables."""
    t = {n: read_table(spark, root, n) for n in
         ("txn_landing", "merchant_master", "customer_master", "settlements", "promos")}
    return quality.expect_relationships([
        ("txn_landing.merchant_id -> merchant_master.merchant_id", t["txn_landing"], "merchant_id",
         t["merchant_master"], "merchant_id"),
        ("txn_landing.customer_id -> customer_master.customer_id", t["txn_landing"], "customer_id",
         t["customer_master"], "customer_id"),
        ("settlements.transaction_id -> txn_landing.transaction_id", t["settlements"], "transaction_id",
         t["txn_landing"], "transaction_id"),
        ("promos.customer_id -> customer_master.customer_id", t["promos"], "customer_id",
         t["customer_master"], "customer_id"),
    ])


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{cc} -> {p}.{pc}' AS relationship, count(*) AS orphan_rows, count(DISTINCT {cc}) AS orphan_values
FROM {c} WHERE {cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pc} = {c}.{cc})"""
    for c, cc, p, pc in [
        ("txn_landing", "merchant_id", "merchant_master", "merchant_id"),
        ("txn_landing", "customer_id", "customer_master", "customer_id"),
        ("settlements", "transaction_id", "txn_landing", "transaction_id"),
        ("promos", "customer_id", "customer_master", "customer_id"),
    ]
)


# ---- ledger -----------------------------------------------------------------

def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_entries")


def ledger_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Downstream ledger measures over the ledger as it stands."""
    return ledger.ledger_metrics(_ledger(spark, root))


def _ledger_measures_sql(src: str, group: str = "") -> str:
    return f"""count(*) AS total_rows,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE transaction_amount > 0 AND (transaction_type IS NULL OR transaction_type IN ('PURCHASE','SUCCESS'))), 0) AS DECIMAL(18,2)) AS gross,
       count(*) FILTER (WHERE transaction_amount < 0 OR transaction_type = 'REFUND') AS refund_count,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE transaction_amount < 0 OR transaction_type = 'REFUND'), 0) AS DECIMAL(18,2)) AS refund_value,
       count(*) FILTER (WHERE transaction_type = 'PURCHASE') AS purchase_count,
       count(*) FILTER (WHERE transaction_type = 'CHARGEBACK') AS chargeback_count,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE transaction_type = 'CHARGEBACK'), 0) AS DECIMAL(18,2)) AS chargeback_value,
       CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(18,2)) AS net,
       count(*) FILTER (WHERE abs(transaction_amount) > 100000) AS large_count
FROM {src} {group}"""


LEDGER_METRICS_SQL = "SELECT " + _ledger_measures_sql("ledger_entries")


def ledger_anomaly_census(spark: SparkSession, root: str) -> DataFrame:
    """Census of the ledger's anomalies."""
    return ledger.anomaly_census(_ledger(spark, root))


LEDGER_ANOMALY_CENSUS_SQL = r"""
WITH a AS (
  SELECT count(transaction_id) - count(DISTINCT transaction_id) AS surplus_ids,
         count(*) FILTER (WHERE transaction_id IS NULL) AS null_ids,
         count(*) FILTER (WHERE merchant_name IS NULL) AS null_merchants,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_customers,
         count(*) FILTER (WHERE transaction_amount < 0) AS negatives,
         count(*) FILTER (WHERE coalesce(TRY_CAST(substr(transaction_timestamp, 1, 4) AS INTEGER) >= 2099, false)
                           OR contains(transaction_timestamp, '/')
                           OR (length(transaction_timestamp) = 10 AND contains(transaction_timestamp, '-'))) AS bad_timestamps,
         count(*) FILTER (WHERE merchant_name IS NOT NULL AND (
              (regexp_matches(merchant_name, '[A-Za-z]') AND (merchant_name = upper(merchant_name) OR merchant_name = lower(merchant_name)))
              OR merchant_name <> trim(merchant_name)
              OR regexp_matches(merchant_name, 'Inc|Ltd|Subscription|Rides|Delivery'))) AS odd_names
  FROM ledger_entries)
SELECT *, CAST(surplus_ids + null_ids + null_merchants + null_customers + bad_timestamps + odd_names AS BIGINT) AS total FROM a
"""


def amount_outliers(spark: SparkSession, root: str, factor: float = 3) -> DataFrame:
    """Ledger rows above ``factor`` times the mean amount."""
    out = ledger.flag_outliers(_ledger(spark, root), factor=factor)
    return out.select("transaction_id", "merchant_name", "transaction_amount", "threshold")


AMOUNT_OUTLIERS_SQL = """
SELECT transaction_id, merchant_name, transaction_amount, t.threshold
FROM ledger_entries, (SELECT 3 * avg(CAST(transaction_amount AS DOUBLE)) AS threshold FROM ledger_entries) t
WHERE transaction_amount > t.threshold
"""


def amount_outlier_removal(spark: SparkSession, root: str, limit: float = 100_000) -> DataFrame:
    """Deletes ledger rows whose absolute amount exceeds ``limit``."""
    return ledger.drop_outliers(_ledger(spark, root), limit=limit)


AMOUNT_OUTLIER_REMOVAL_SQL = """
SELECT * FROM ledger_entries WHERE transaction_amount IS NULL OR abs(transaction_amount) <= 100000
"""


def treatment_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Raw, naively fixed and safely fixed ledger measures side by side."""
    return ledger.compare_treatments(ledger.treatment_plans(_ledger(spark, root)))


TREATMENT_COMPARISON_SQL = f"""
WITH base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_timestamp DESC NULLS LAST,
             transaction_amount DESC NULLS LAST, customer_id DESC NULLS LAST, merchant_name DESC NULLS LAST,
             transaction_type DESC NULLS LAST, source_system DESC NULLS LAST, payment_method DESC NULLS LAST,
             region DESC NULLS LAST) AS rn
    FROM ledger_entries WHERE NOT {q.blank('transaction_id')}) WHERE rn = 1),
plans AS (
  SELECT 'raw' AS plan, transaction_amount, transaction_type FROM ledger_entries
  UNION ALL SELECT 'naive', CAST(abs(transaction_amount) AS DECIMAL(18,2)), transaction_type FROM base
  UNION ALL SELECT 'safe', transaction_amount,
         CASE WHEN transaction_amount < 0 AND transaction_type IS NOT NULL AND transaction_type NOT IN ('REFUND','CHARGEBACK')
              THEN 'REFUND' ELSE transaction_type END FROM base)
SELECT plan, count(*) AS rows,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE transaction_amount > 0 AND (transaction_type IS NULL OR transaction_type IN ('PURCHASE','SUCCESS'))), 0) AS DECIMAL(18,2)) AS gross,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE transaction_amount < 0 OR transaction_type = 'REFUND'), 0) AS DECIMAL(18,2)) AS refund_value,
       CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(18,2)) AS net,
       count(*) FILTER (WHERE abs(transaction_amount) > 100000) AS large_count
FROM plans GROUP BY plan
"""


def ledger_remediation_run(spark: SparkSession, root: str, decisions: dict[str, str] | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Trusted ledger rebuilt from the dirty one with the approved fixes (all, unless
    ``decisions`` marks some REJECT). Writes it to ``ledger`` and the rows removed per
    fix to ``removed`` in ``out_dir``, by default a new folder in shared storage."""
    out = out_dir or scratch_path(spark, "ledger")
    cleaned, removed = ledger.apply_treatment(_ledger(spark, root), read_table(spark, root, "merchant_master"), decisions)
    cleaned.write.parquet(f"{out}/ledger")
    spark.createDataFrame(list(removed.items()), "fix string, rows_removed long").coalesce(1).write.json(f"{out}/removed")
    return spark.read.schema(cleaned.schema).parquet(f"{out}/ledger")


_PARSED = ("coalesce(try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S'), "
           "try_strptime(transaction_timestamp, '%Y/%m/%d %H:%M'), try_strptime(transaction_timestamp, '%d-%m-%Y'))")
LEDGER_REMEDIATION_RUN_SQL = f"""
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_PARSED} DESC NULLS LAST,
             transaction_amount DESC NULLS LAST, transaction_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST,
             merchant_name DESC NULLS LAST, transaction_type DESC NULLS LAST, source_system DESC NULLS LAST,
             payment_method DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM ledger_entries WHERE NOT {q.blank('transaction_id')}) WHERE rn = 1),
f AS (SELECT transaction_id, coalesce(customer_id, 'GUEST') AS customer_id, coalesce(merchant_name, 'UNKNOWN') AS merchant_name,
             transaction_amount,
             CASE WHEN regexp_full_match(transaction_timestamp, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
                       AND try_strptime(transaction_timestamp, '%Y/%m/%d %H:%M') IS NOT NULL
                  THEN strftime(try_strptime(transaction_timestamp, '%Y/%m/%d %H:%M'), '%Y-%m-%d %H:%M:%S')
                  WHEN regexp_full_match(transaction_timestamp, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                       AND try_strptime(transaction_timestamp, '%d-%m-%Y') IS NOT NULL
                  THEN strftime(try_strptime(transaction_timestamp, '%d-%m-%Y'), '%Y-%m-%d %H:%M:%S')
                  ELSE transaction_timestamp END AS transaction_timestamp,
             transaction_type, source_system, payment_method, region FROM d),
g AS (SELECT * FROM f WHERE coalesce({_PARSED} < TIMESTAMP '2099-01-01 00:00:00', true)),
b AS (SELECT DISTINCT upper(trim(merchant_name)) AS brand FROM merchant_master
      WHERE merchant_name IS NOT NULL AND trim(merchant_name) <> ''),
c AS (SELECT g.transaction_id, min(b.brand) AS brand FROM g JOIN b ON starts_with(upper(trim(g.merchant_name)), b.brand)
      GROUP BY g.transaction_id)
SELECT g.transaction_id, g.customer_id, coalesce(c.brand, trim(g.merchant_name)) AS merchant_name,
       g.transaction_amount, g.transaction_timestamp,
       CASE WHEN g.transaction_amount < 0 AND g.transaction_type IS NOT NULL AND g.transaction_type NOT IN ('REFUND','CHARGEBACK')
            THEN 'REFUND' ELSE g.transaction_type END AS transaction_type,
       g.source_system, g.payment_method, g.region, 'CLEANED' AS status
FROM g LEFT JOIN c USING (transaction_id)
"""


def decision_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Per run of a model: verdicts, how many match their label, and what they
    cost in tokens and time. Entries logged twice count once; a verdict in lower
    case counts as given, and one without a label cannot be correct."""
    log = read_table(spark, root, "decision_log").dropDuplicates(["decision_id"])
    correct = F.coalesce(F.upper(F.trim("predicted")) == F.col("expected"), F.lit(False))
    return log.groupBy("eval_run").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count("expected").alias("labelled"),
        F.count_if(correct).alias("correct"),
        F.round(100 * F.count_if(correct) / F.nullif(F.count("expected"), F.lit(0)), 2).alias("correct_pct"),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
        F.sum("latency_ms").alias("latency_ms"),
    )
