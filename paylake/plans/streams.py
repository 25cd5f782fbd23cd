"""Streaming jobs over the landed tables, each run to completion on what has
landed (``availableNow``) with output and checkpoints in a fresh folder of
the shared checkpoint folder. ``*_SQL`` constants state the final results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.plans.feeds import FEED_REPLAY_RECOVERY_SQL, RECS_CTE, _num, _t
from paylake.sources import sinks
from paylake.sources.tables import table_path
from paylake.streaming import jobs


def _out(spark: SparkSession, name: str) -> str:
    return sinks.scratch_path(spark, "stream", name)


def stream_period_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Tumbling five-minute line counts, completed value and merchants, continuously."""
    return jobs.stream_period_metrics(spark, table_path(root, "txn_landing"), _out(spark, "period_metrics"))


STREAM_PERIOD_METRICS_SQL = """
SELECT make_timestamp((epoch_us(landed_at) // 300000000) * 300000000) AS window_start,
       make_timestamp((epoch_us(landed_at) // 300000000) * 300000000 + 300000000) AS window_end,
       count(*) AS lines,
       CAST(coalesce(sum(CASE WHEN upper(trim(status)) = 'COMPLETED' AND regexp_full_match(trim(amount), '-?[0-9]+(\\.[0-9]+)?')
                              THEN TRY_CAST(trim(amount) AS DECIMAL(18,2)) END), 0) AS DECIMAL(18,2)) AS gmv,
       count(DISTINCT merchant_id) AS merchants
FROM txn_landing GROUP BY 1, 2
"""


def stream_sla_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Sliding four-hour unloaded value per merchant over outage records, continuously."""
    return jobs.stream_sla_exposure(spark, table_path(root, "feed_files"), _out(spark, "sla_exposure"))


STREAM_SLA_EXPOSURE_SQL = f"""
WITH {RECS_CTE},
x AS (SELECT landed_at, upper(trim(coalesce({_t('merchant_name')}, {_t('merchant_nm')}))) AS merchant_name,
             coalesce(CASE WHEN {_num('amount')} > 0 THEN {_num('amount')} END, 0) AS v
      FROM recs WHERE starts_with(file_path, 'bronze/outage/')),
y AS (SELECT merchant_name, date_trunc('hour', landed_at) - k * INTERVAL 1 HOUR AS window_start, v
      FROM x, range(4) t(k) WHERE merchant_name IS NOT NULL AND merchant_name <> '')
SELECT merchant_name, window_start, window_start + INTERVAL 4 HOUR AS window_end, count(*) AS records,
       CAST(sum(v) AS DECIMAL(18,2)) AS exposure
FROM y GROUP BY merchant_name, window_start
"""


def stream_replay_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Feed records whose ID was not already kept within the replay horizon."""
    return jobs.stream_replay_dedup(spark, table_path(root, "feed_files"), _out(spark, "replay_dedup"))


def feed_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """Feed files loaded continuously into a keyed target, exactly once."""
    return jobs.stream_feed_load(spark, table_path(root, "feed_files"), _out(spark, "feed_load"))


FEED_STREAM_LOAD_SQL = FEED_REPLAY_RECOVERY_SQL.replace(
    ", TIMESTAMP '2026-04-01 00:00:00' AS _loaded_at", "")
