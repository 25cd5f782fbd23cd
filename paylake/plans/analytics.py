"""Analytical questions and business feeds over Silver transactions.

Each job reads the table folder ``root``; the ``*_SQL`` constants state the
same results in DuckDB SQL and are compared with the jobs in the tests.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions import sqltext as q
from paylake.functions.columns import upper_trim
from paylake.operators import analytics, business, clean
from paylake.operators.churn import predict_churn
from paylake.operators.fraud import screen
from paylake.plans.defaults import AS_OF, FEE_DAY, FORECAST_FROM, RUN_ID
from paylake.sources.sinks import scratch_path
from paylake.sources.tables import read_table


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return clean.silver(read_table(spark, root, "txn_landing"))


S = q.silver_cte()
AS_OF_SQL = f"DATE '{AS_OF.isoformat()}'"
FAILED_RATE = q.rhu("count(*) FILTER (WHERE status = 'FAILED')", "count(*)")


def metric_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Named measures by merchant category over Silver."""
    facts = analytics.with_category(_silver(spark, root), read_table(spark, root, "merchant_master"))
    return analytics.metric_query(
        facts, ["category"],
        ["revenue", "txn_count", "failed_count", "failure_rate_pct", "avg_amount", "unique_customers"],
    )


METRIC_BY_DIMENSION_SQL = f"""
WITH {S}
SELECT m.category,
       CAST(coalesce(sum(s.amount) FILTER (WHERE s.status = 'COMPLETED'), 0) AS DECIMAL(18,2)) AS revenue,
       count(*) AS txn_count, count(*) FILTER (WHERE s.status = 'FAILED') AS failed_count,
       {q.rhu("count(*) FILTER (WHERE s.status = 'FAILED')", "count(*)")} AS failure_rate_pct,
       {q.rhu(q.cents('sum(s.amount)'), 'count(*)', mult=1, num_scale=2, decimal=True)} AS avg_amount,
       count(DISTINCT s.customer_id) AS unique_customers
FROM silver s LEFT JOIN merchant_master m ON s.merchant_id = m.merchant_id
GROUP BY m.category
"""


def top_merchants(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top merchants by completed revenue."""
    return analytics.top_merchants(_silver(spark, root), read_table(spark, root, "merchant_master"), n)


TOP_MERCHANTS_SQL = f"""
WITH {S},
a AS (SELECT merchant_id,
             CAST(coalesce(sum(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(18,2)) AS revenue,
             count(*) AS txn_count
      FROM silver WHERE merchant_id IS NOT NULL GROUP BY merchant_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, merchant_id ASC) AS INTEGER) AS rank, * FROM a)
SELECT r.rank, r.merchant_id, m.merchant_name, r.revenue, r.txn_count
FROM r LEFT JOIN merchant_master m ON r.merchant_id = m.merchant_id WHERE r.rank <= 10
"""


def failure_rate_by_method(spark: SparkSession, root: str) -> DataFrame:
    """Total, failed and failure rate per payment method (case-insensitive)."""
    return analytics.failure_rate_by(_silver(spark, root), upper_trim("payment_method"), "payment_method")


FAILURE_RATE_BY_METHOD_SQL = f"""
WITH {S}
SELECT upper(trim(payment_method)) AS payment_method, count(*) AS total,
       count(*) FILTER (WHERE status = 'FAILED') AS failed, {FAILED_RATE} AS failure_rate_pct
FROM silver GROUP BY upper(trim(payment_method))
"""


def high_spend_customers(spark: SparkSession, root: str, min_total: float = 1000) -> DataFrame:
    """Known customers whose completed spend exceeds ``min_total``, ranked."""
    return analytics.customer_spend(
        _silver(spark, root), read_table(spark, root, "customer_master"), min_total
    )


HIGH_SPEND_CUSTOMERS_SQL = f"""
WITH {S},
a AS (SELECT customer_id,
             CAST(coalesce(sum(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(18,2)) AS total_spent,
             count(*) FILTER (WHERE status = 'COMPLETED') AS orders
      FROM silver GROUP BY customer_id),
k AS (SELECT a.*, c.full_name, c.tier, c.city FROM a JOIN customer_master c USING (customer_id)
      WHERE a.total_spent > 1000)
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, full_name, tier, city, total_spent, orders
FROM k
"""


def inactive_customers(spark: SparkSession, root: str, as_of: date = AS_OF,
                       tier: str = "GOLD", days: int = 30) -> DataFrame:
    """Customers of a tier with no transaction in the last ``days`` days."""
    return analytics.inactive_customers(
        _silver(spark, root), read_table(spark, root, "customer_master"), as_of, tier, days
    )


INACTIVE_CUSTOMERS_SQL = f"""
WITH {S},
d AS (SELECT customer_id, transaction_date FROM silver
      WHERE transaction_date IS NOT NULL AND transaction_date <= {AS_OF_SQL})
SELECT c.customer_id, c.city, (SELECT max(transaction_date) FROM d WHERE d.customer_id = c.customer_id) AS last_txn_date
FROM customer_master c
WHERE c.tier = 'GOLD' AND NOT EXISTS (
  SELECT 1 FROM d WHERE d.customer_id = c.customer_id AND d.transaction_date > {AS_OF_SQL} - INTERVAL 30 DAY)
"""


def month_over_month_growth(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Summed amount per merchant this month against last month."""
    return analytics.month_growth(_silver(spark, root), as_of)


MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH {S},
a AS (SELECT merchant_id,
             sum(amount) FILTER (WHERE date_trunc('month', transaction_date) = date_trunc('month', {AS_OF_SQL})) AS tm,
             sum(amount) FILTER (WHERE date_trunc('month', transaction_date) = date_trunc('month', {AS_OF_SQL}) - INTERVAL 1 MONTH) AS lm
      FROM silver WHERE merchant_id IS NOT NULL GROUP BY merchant_id)
SELECT merchant_id, CAST(tm AS DECIMAL(18,2)) AS this_month, CAST(lm AS DECIMAL(18,2)) AS last_month,
       CASE WHEN lm = 0 THEN 0.0 ELSE {q.rhu(q.cents('tm - lm'), q.cents('lm'))} END AS growth_pct
FROM a WHERE tm IS NOT NULL AND lm IS NOT NULL
"""


def refund_rate_leaders(spark: SparkSession, root: str, as_of: date = AS_OF, n: int = 5) -> DataFrame:
    """Top merchants by refunded share, year to date."""
    return analytics.refund_rate(_silver(spark, root), read_table(spark, root, "merchant_master"), as_of, n)


REFUND_RATE_LEADERS_SQL = f"""
WITH {S},
a AS (SELECT merchant_id, count(*) FILTER (WHERE status = 'REFUNDED') AS refunded, count(*) AS considered
      FROM silver
      WHERE merchant_id IN (SELECT merchant_id FROM merchant_master)
        AND transaction_date BETWEEN date_trunc('year', {AS_OF_SQL}) AND {AS_OF_SQL}
        AND status IN ('REFUNDED', 'COMPLETED', 'FAILED')
      GROUP BY merchant_id),
r AS (SELECT *, {q.rhu('refunded', 'considered')} AS refund_rate_pct FROM a),
k AS (SELECT CAST(row_number() OVER (ORDER BY refund_rate_pct DESC, merchant_id ASC) AS INTEGER) AS rank, * FROM r)
SELECT k.rank, k.merchant_id, m.merchant_name, k.refunded, k.considered, k.refund_rate_pct
FROM k LEFT JOIN merchant_master m USING (merchant_id) WHERE k.rank <= 5
"""


def low_ticket_merchants(spark: SparkSession, root: str, min_txns: int = 2, max_avg: float = 1000) -> DataFrame:
    """Merchants with at least ``min_txns`` transactions and low revenue per transaction."""
    return analytics.flag_merchants(_silver(spark, root), min_txns, max_avg)


def guarded_select(spark: SparkSession, root: str,
                   sql: str = "SELECT upper(trim(status)) AS status, count(*) AS lines "
                              "FROM txn_landing GROUP BY upper(trim(status))",
                   max_rows: int = 500) -> DataFrame:
    """Ad-hoc read-only SELECT over the landed, merchant and customer tables."""
    names = ("txn_landing", "merchant_master", "customer_master")
    tables = {n: read_table(spark, root, n) for n in names}
    return analytics.run_select(spark, sql, tables, max_rows)


# ---- business feeds -------------------------------------------------------

def churn_risk(spark: SparkSession, root: str, as_of: date = AS_OF, days: int = 14) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return business.churn_risk(_silver(spark, root), as_of, days)


CHURN_RISK_SQL = f"""
WITH {S}
SELECT customer_id, CAST({AS_OF_SQL} - max(transaction_date) AS INTEGER) AS recency_days,
       count(*) AS frequency,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(18,2)) AS monetary,
       ({AS_OF_SQL} - max(transaction_date)) > 14 AS at_risk
FROM silver WHERE customer_id IS NOT NULL AND transaction_date <= {AS_OF_SQL}
GROUP BY customer_id
"""


def merchant_risk(spark: SparkSession, root: str, threshold: float = 30) -> DataFrame:
    """Daily failure rate per merchant, suspicious above ``threshold``."""
    return business.merchant_risk(_silver(spark, root), threshold)


MERCHANT_RISK_SQL = f"""
WITH {S},
a AS (SELECT merchant_id, transaction_date AS txn_date, count(*) AS txns,
             count(*) FILTER (WHERE status = 'FAILED') AS failed, {FAILED_RATE} AS failure_rate_pct
      FROM silver WHERE merchant_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL)
SELECT *, failure_rate_pct > 30 AS suspicious,
       CASE WHEN txns >= 30 THEN 'HIGH' WHEN txns >= 10 THEN 'MEDIUM' ELSE 'LOW' END AS confidence_level
FROM a
"""


def marketing_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue attributed to promotion channels, with cost and ROI."""
    return business.marketing_attribution(_silver(spark, root), read_table(spark, root, "promos"))


MARKETING_ATTRIBUTION_SQL = f"""
WITH {S},
p AS (SELECT *, lower(trim(channel)) AS ch FROM (SELECT DISTINCT * FROM promos)
      WHERE customer_id IS NOT NULL AND channel IS NOT NULL AND discount_pct IS NOT NULL),
n AS (SELECT customer_id, count(*) AS cnt FROM p GROUP BY customer_id),
r AS (SELECT customer_id, sum(amount) AS rev FROM silver
      WHERE status = 'COMPLETED' AND customer_id IS NOT NULL GROUP BY customer_id),
s AS (SELECT p.ch, p.discount_pct, CAST(coalesce(r.rev, 0) AS DOUBLE) / n.cnt AS share
      FROM p JOIN n USING (customer_id) LEFT JOIN r USING (customer_id))
SELECT ch AS channel, count(*) AS promotions, round(sum(share), 2) AS attributed_revenue,
       round(sum(share * discount_pct), 2) AS cost,
       CASE WHEN sum(share * discount_pct) <> 0
            THEN round((sum(share) - sum(share * discount_pct)) / sum(share * discount_pct), 4) END AS roi
FROM s GROUP BY ch
"""


def customer_segments(spark: SparkSession, root: str, as_of: date = AS_OF, days: int = 30) -> DataFrame:
    """Spend segments over the last ``days`` days."""
    return business.customer_segments(_silver(spark, root), as_of, days)


CUSTOMER_SEGMENTS_SQL = f"""
WITH {S},
a AS (SELECT customer_id,
             CAST(coalesce(sum(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(18,2)) AS spend,
             count(*) FILTER (WHERE status = 'COMPLETED') AS frequency
      FROM silver WHERE customer_id IS NOT NULL
        AND transaction_date > {AS_OF_SQL} - INTERVAL 30 DAY AND transaction_date <= {AS_OF_SQL}
      GROUP BY customer_id)
SELECT *, CASE WHEN spend > 5000 THEN 'VIP' WHEN spend >= 1000 THEN 'High'
               WHEN spend >= 200 THEN 'Mid' ELSE 'Low' END AS segment
FROM a
"""


def compliance_summary(spark: SparkSession, root: str, limit: float = 50_000) -> DataFrame:
    """Daily totals per payment method, large amounts marked for review."""
    return business.compliance_summary(_silver(spark, root), limit)


COMPLIANCE_SUMMARY_SQL = f"""
WITH {S}
SELECT transaction_date AS txn_date, upper(trim(payment_method)) AS payment_method, count(*) AS txns,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total_amount,
       count(*) FILTER (WHERE amount > 50000) AS review_count,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 50000), 0) AS DECIMAL(18,2)) AS review_amount
FROM silver GROUP BY 1, 2
"""


def fee_analysis(spark: SparkSession, root: str, day: date = FEE_DAY) -> DataFrame:
    """Completed volume per payment method on one day, fees and net revenue."""
    return business.fee_analysis(_silver(spark, root), day)


FEE_ANALYSIS_SQL = f"""
WITH {S},
a AS (SELECT upper(trim(payment_method)) AS payment_method, count(*) AS txns,
             CAST(sum(amount) AS DECIMAL(18,2)) AS volume
      FROM silver WHERE status = 'COMPLETED' AND transaction_date = DATE '{FEE_DAY.isoformat()}' GROUP BY 1),
r AS (SELECT *, CASE payment_method WHEN 'CREDIT_CARD' THEN 2.0 WHEN 'DEBIT_CARD' THEN 1.5
                                     WHEN 'UPI' THEN 0.0 END::DOUBLE AS fee_rate_pct FROM a)
SELECT payment_method, txns, volume, fee_rate_pct,
       CAST(round(volume * CAST(fee_rate_pct AS DECIMAL(6,3)) / 100, 2) AS DECIMAL(18,2)) AS fee,
       CAST(volume - CAST(round(volume * CAST(fee_rate_pct AS DECIMAL(6,3)) / 100, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS net_revenue
FROM r
"""


def settlement_reconciliation(spark: SparkSession, root: str, tolerance: float = 1) -> DataFrame:
    """Completed card transactions against gateway settlements."""
    return business.reconcile_settlements(
        _silver(spark, root), read_table(spark, root, "settlements"), tolerance
    )


SETTLEMENT_RECONCILIATION_SQL = f"""
WITH {S},
l AS (SELECT transaction_id, amount AS ledger_amount FROM silver
      WHERE status = 'COMPLETED' AND upper(trim(payment_method)) IN ('CREDIT_CARD', 'DEBIT_CARD')),
st AS (SELECT transaction_id, min(gateway) AS gateway, CAST(sum(amount) AS DECIMAL(18,2)) AS settled_amount
       FROM settlements GROUP BY transaction_id)
SELECT l.transaction_id, l.ledger_amount, st.gateway, st.settled_amount,
       CAST(st.settled_amount - l.ledger_amount AS DECIMAL(18,2)) AS variance,
       CASE WHEN st.settled_amount IS NULL THEN 'missing'
            WHEN abs(st.settled_amount - l.ledger_amount) <= 1 THEN 'matched' ELSE 'disputed' END AS state
FROM l LEFT JOIN st USING (transaction_id)
"""


def settlement_variance_by_gateway(spark: SparkSession, root: str) -> DataFrame:
    """Net variance and state counts per gateway."""
    recon = settlement_reconciliation(spark, root)
    return business.variance_by_gateway(recon)


def transactions_after_cutoff(spark: SparkSession, root: str, cutoff: date = date(2026, 3, 15)) -> DataFrame:
    """Silver transactions dated strictly after ``cutoff``."""
    s = clean.filter_after(_silver(spark, root), "transaction_date", cutoff)
    return s.select("transaction_id", "amount", "transaction_date", "merchant_id")


TRANSACTIONS_AFTER_CUTOFF_SQL = f"""
WITH {S}
SELECT transaction_id, amount, transaction_date, merchant_id FROM silver
WHERE transaction_date > DATE '2026-03-15'
"""


def first_arrival_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First-arrived line per transaction ID; ID-less lines pass through."""
    return clean.dedup_first(read_table(spark, root, "txn_landing"))


FIRST_ARRIVAL_DEDUP_SQL = f"""
SELECT transaction_id, amount, status, merchant_id, customer_id, transaction_date, payment_method,
       payment_gateway, source_file, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY trim(transaction_id)
        ORDER BY landed_at NULLS FIRST, source_file NULLS FIRST, amount NULLS FIRST, status NULLS FIRST,
                 merchant_id NULLS FIRST, customer_id NULLS FIRST, transaction_date NULLS FIRST,
                 payment_method NULLS FIRST, payment_gateway NULLS FIRST, transaction_id NULLS FIRST) AS rn
      FROM txn_landing WHERE NOT {q.blank('transaction_id')})
WHERE rn = 1
UNION ALL
SELECT * FROM txn_landing WHERE {q.blank('transaction_id')}
"""


def staged_transactions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Staging view of keyed positive-amount lines, stamped with the load time."""
    from paylake.plans.defaults import AS_OF_TS

    return clean.stage(read_table(spark, root, "txn_landing"), as_of or AS_OF_TS)


STAGED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, merchant_id, {q.num('amount')} AS amount, payment_method,
       {q.iso_date('transaction_date')} AS transaction_date, upper(trim(status)) AS transaction_status,
       TIMESTAMP '2026-04-01 00:00:00' AS loaded_at
FROM txn_landing WHERE transaction_id IS NOT NULL AND {q.num('amount')} > 0
"""


def run_funnel_counts(spark: SparkSession, root: str, max_bad_pct: float = 5, run_id: str = RUN_ID,
                      out_dir: str | None = None) -> DataFrame:
    """Row funnel of the daily run with its gate status, saved as JSON with the run's
    ID under ``out_dir``, by default a new folder in shared storage."""
    out = (out_dir or scratch_path(spark, "run_counts")) + f"/{run_id}"
    counts = clean.stage_counts(read_table(spark, root, "txn_landing"), max_bad_pct)
    counts.select(F.lit(run_id).alias("run_id"), "*").write.json(out)
    return spark.read.schema(counts.schema).json(out)


_OK = f"(NOT {q.blank('transaction_id')} AND {q.num('amount')} >= 0)"
RUN_FUNNEL_COUNTS_SQL = f"""
WITH a AS (SELECT count(*) AS input_rows, count(*) FILTER (WHERE {_OK}) AS after_filter,
                  count(DISTINCT CASE WHEN {_OK} THEN trim(transaction_id) END) AS after_dedup
           FROM txn_landing)
SELECT input_rows, after_filter, after_dedup, after_dedup AS output_rows,
       {q.rhu('input_rows - after_filter', 'input_rows')} AS bad_pct,
       {q.rhu('after_dedup', 'input_rows')} AS survival_pct,
       CASE WHEN {q.rhu('input_rows - after_filter', 'input_rows')} > 5 THEN 'HALTED' ELSE 'SUCCESS' END AS status
FROM a
"""


LOW_TICKET_MERCHANTS_SQL = f"""
WITH {S},
a AS (SELECT merchant_id, count(*) AS txn_count,
             CAST(coalesce(sum(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(18,2)) AS total_revenue
      FROM silver WHERE merchant_id IS NOT NULL GROUP BY merchant_id),
b AS (SELECT *, {q.rhu(q.cents('total_revenue'), 'txn_count', mult=1, num_scale=2, decimal=True)} AS revenue_per_txn FROM a)
SELECT merchant_id, txn_count, total_revenue, revenue_per_txn,
       'revenue per transaction ' || CAST(revenue_per_txn AS VARCHAR) || ' is below 1,000 over '
       || CAST(txn_count AS VARCHAR) || ' transactions' AS reason
FROM b
WHERE txn_count >= 2 AND revenue_per_txn < 1000
"""


def churn_prediction(spark: SparkSession, root: str, as_of: date = FORECAST_FROM) -> DataFrame:
    """Which customers will make no transaction in the 14 days from ``as_of`` on,
    beside what happened."""
    return predict_churn(read_table(spark, root, "txn_landing"), as_of)


def fraud_screening(spark: SparkSession, root: str) -> DataFrame:
    """Suspicious transactions with severity and reason, and the legitimate
    customers who would be blocked at each score."""
    return screen(_silver(spark, root), read_table(spark, root, "customer_master"), read_table(spark, root, "merchant_master"))
