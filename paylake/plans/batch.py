"""Batch jobs that write layered tables: the daily Bronze/Silver/Gold run, the
incremental transaction fact and the per-partner feeds.

Each job writes under a run folder (by default a fresh folder inside the
shared checkpoint folder) and returns what it wrote, read back from storage,
so the returned DataFrame's lineage starts at the written files.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions import sqltext as q
from paylake.functions.columns import MONEY, hex_sha256
from paylake.operators import clean, marts
from paylake.plans.defaults import RUN_ID, SPLIT_TS
from paylake.sources import sinks
from paylake.sources.tables import read_table, table_path

SILVER_COLUMNS = ("transaction_id", "amount", "status", "merchant_id", "customer_id", "transaction_date",
                  "payment_method", "merchant_name", "category", "city", "quality_flag", "ingestion_timestamp",
                  "pipeline_run_id")


def _empty_silver(spark: SparkSession) -> DataFrame:
    schema = ("transaction_id string, amount decimal(18,2), status string, merchant_id string, customer_id string, "
              "transaction_date date, payment_method string, merchant_name string, category string, city string, "
              "quality_flag string, ingestion_timestamp timestamp, pipeline_run_id string")
    return spark.createDataFrame([], schema)


def daily_medallion_run(spark: SparkSession, root: str, run_id: str = RUN_ID, max_bad_pct: float = 5.0,
                        out_dir: str | None = None) -> DataFrame:
    """Lands transaction lines as Bronze, cleans and enriches them into
    Silver and builds the Gold tables; halts before Silver when more than
    ``max_bad_pct`` of the lines fail the ID or amount check. Writes a run
    record with the row count of every stage. Returns Silver."""
    run = out_dir or sinks.scratch_path(spark, "daily_run")
    record = {"run_id": run_id, "started_at": datetime.now().isoformat(timespec="seconds")}
    if not sinks.path_exists(spark, table_path(root, "txn_landing")):
        record["status"] = "SKIPPED"
        _write_record(spark, run, record)
        return _empty_silver(spark)
    landing = read_table(spark, root, "txn_landing")
    bronze = landing.select(
        *[F.col(c).cast("string").alias(c) for c in
          ("transaction_id", "amount", "status", "merchant_id", "customer_id", "transaction_date",
           "payment_method", "payment_gateway")],
        "source_file", F.col("landed_at").alias("ingestion_timestamp"), F.lit(run_id).alias("pipeline_run_id"),
        F.to_date("landed_at").alias("landing_date"))
    sinks.overwrite_partitions(bronze, run + "/bronze", ["landing_date"])
    bronze = spark.read.parquet(run + "/bronze").withColumn("landed_at", F.col("ingestion_timestamp"))
    funnel = clean.stage_counts(bronze, max_bad_pct).collect()[0].asDict()
    record.update(funnel)
    bad = funnel["input_rows"] - funnel["after_filter"]
    if funnel["input_rows"] and 100.0 * bad / funnel["input_rows"] > max_bad_pct:
        record["status"] = "HALTED"
        _write_record(spark, run, record)
        return _empty_silver(spark)
    silver = clean.enrich(clean.silver(bronze), read_table(spark, root, "merchant_master"))
    silver = silver.select(
        "transaction_id", "amount", "status", "merchant_id", "customer_id", "transaction_date", "payment_method",
        "merchant_name", "category", "city", "quality_flag",
        F.col("landed_at").cast("timestamp").alias("ingestion_timestamp"), F.lit(run_id).alias("pipeline_run_id"))
    sinks.overwrite_partitions(silver, run + "/silver", ["transaction_date"])
    written = spark.read.parquet(run + "/silver").select(*SILVER_COLUMNS)
    merchants = read_table(spark, root, "merchant_master")
    sinks.overwrite_partitions(marts.merchant_performance(written, merchants, daily=True),
                               run + "/gold/merchant_daily", ["report_date"])
    sinks.overwrite_partitions(marts.daily_summary(written), run + "/gold/daily_summary", ["report_date"])
    marts.customer_ltv(written).write.mode("overwrite").parquet(run + "/gold/customer_ltv")
    record["status"] = "SUCCESS"
    record["silver_rows"] = spark.read.parquet(run + "/silver").count()
    _write_record(spark, run, record)
    return written


def _write_record(spark: SparkSession, run: str, record: dict) -> None:
    spark.createDataFrame([(json.dumps(record, default=str),)], "value string").coalesce(1).write.mode(
        "overwrite").text(run + "/run_record")


DAILY_MEDALLION_RUN_SQL = f"""
WITH {q.silver_cte()}
SELECT s.transaction_id, s.amount, s.status, s.merchant_id, s.customer_id, s.transaction_date, s.payment_method,
       m.merchant_name, m.category, m.city,
       CASE WHEN m.merchant_id IS NOT NULL THEN 'CLEAN' ELSE 'UNMATCHED' END AS quality_flag,
       s.landed_at AS ingestion_timestamp, '{RUN_ID}' AS pipeline_run_id
FROM silver s LEFT JOIN merchant_master m ON s.merchant_id = m.merchant_id
WHERE (SELECT 100.0 * count(*) FILTER (WHERE NOT (NOT {q.blank('transaction_id')} AND coalesce({q.num('amount')} >= 0, false)))
       / count(*) FROM txn_landing) <= 5
"""

FACT_COLUMNS = ("transaction_id", "customer_id", "merchant_id", "amount", "status", "transaction_date",
                "payment_method", "customer_tier", "merchant_name", "category", "gmv_contribution", "loaded_at")


def fact_incremental_upsert(spark: SparkSession, root: str, cutoff: datetime = SPLIT_TS,
                            out_dir: str | None = None) -> DataFrame:
    """Maintains the enriched transaction fact incrementally in two runs: the
    lines landed before ``cutoff``, then all lines. The second run takes only
    rows above the stored load-time high-water mark, replaces them by key and
    rewrites only the transaction-date partitions it touches."""
    target = (out_dir or sinks.scratch_path(spark, "fact_transactions")) + "/fct_transactions"
    landing = read_table(spark, root, "txn_landing")
    customers = read_table(spark, root, "customer_master")
    merchants = read_table(spark, root, "merchant_master")
    for lines in (landing.where(F.col("landed_at") < F.lit(cutoff)), landing):
        if sinks.path_exists(spark, target):  # the newest line of a key wins, so older lines cannot matter
            mark = spark.read.parquet(target).agg(F.max("loaded_at")).first()[0]
            lines = lines.where(F.col("landed_at") > F.lit(mark))
        fact = marts.fct_transactions(clean.silver(lines, strict=True), customers, merchants)
        sinks.incremental_upsert(spark, fact, target, "transaction_id", "loaded_at", "transaction_date")
    return spark.read.parquet(target).select(*FACT_COLUMNS)


FACT_INCREMENTAL_UPSERT_SQL = f"""
WITH {q.silver_cte(strict=True, name='staged')}
SELECT s.transaction_id, s.customer_id, s.merchant_id, s.amount, s.status, s.transaction_date,
       s.payment_method, c.tier AS customer_tier, m.merchant_name, m.category,
       CAST(CASE WHEN s.status = 'COMPLETED' THEN s.amount ELSE 0 END AS DECIMAL(18,2)) AS gmv_contribution,
       s.landed_at AS loaded_at
FROM staged s LEFT JOIN customer_master c ON s.customer_id = c.customer_id
LEFT JOIN merchant_master m ON s.merchant_id = m.merchant_id
"""


def partner_merchant_feeds(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One Parquet folder per partner with its merchants' Silver transactions,
    customer IDs replaced by SHA-256."""
    silver = clean.silver(read_table(spark, root, "txn_landing"))
    merchants = read_table(spark, root, "merchant_master")
    partners = merchants.where(F.col("partner_id").isNotNull()).select("merchant_id", "partner_id")
    feed = silver.join(partners, "merchant_id").select(
        "partner_id", "transaction_id", "merchant_id", F.col("amount").cast(MONEY).alias("amount"), "status",
        hex_sha256("customer_id").alias("customer_hash"))
    path = (out_dir or sinks.scratch_path(spark, "partner_feeds")) + "/feeds"
    sinks.partner_feeds(feed, path)
    back = spark.read.option("basePath", path).parquet(path)
    return back.select(F.col("partner_id").cast("string").alias("partner_id"), "transaction_id", "merchant_id",
                       "amount", "status", "customer_hash")


PARTNER_MERCHANT_FEEDS_SQL = f"""
WITH {q.silver_cte()}
SELECT m.partner_id, s.transaction_id, s.merchant_id, s.amount, s.status, sha256(s.customer_id) AS customer_hash
FROM silver s JOIN merchant_master m ON s.merchant_id = m.merchant_id WHERE m.partner_id IS NOT NULL
"""

