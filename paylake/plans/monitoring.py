"""Loader monitoring and run-health jobs. ``*_SQL`` constants state the same
results in DuckDB SQL."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from paylake.operators import clean, marts, monitoring, quality
from paylake.plans.defaults import SPLIT_TS
from paylake.sources.tables import read_table

ALARM_START = datetime(2026, 3, 29, 0, 0, 0)
ALARM_END = datetime(2026, 3, 31, 0, 0, 0)


def _points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_points")


# Deduplicated points with their 5-minute period, in DuckDB SQL.
POINTS_CTE = """pts AS (SELECT DISTINCT metric, component, ts, value FROM metric_points WHERE value IS NOT NULL),
per AS (SELECT component, make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS period_start,
               sum(value) FILTER (WHERE metric = 'records_in') AS records_in,
               sum(value) FILTER (WHERE metric = 'rows_loaded') AS rows_loaded,
               sum(value) FILTER (WHERE metric = 'errors') AS errors,
               sum(value) FILTER (WHERE metric = 'throttles') AS throttles,
               max(value) FILTER (WHERE metric = 'delivery_lag_s') AS max_lag
        FROM pts GROUP BY ALL)"""


def load_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Sent against loaded per component and five-minute period."""
    return monitoring.load_gaps(_points(spark, root))


LOAD_GAPS_SQL = f"""
WITH {POINTS_CTE}
SELECT component, period_start, coalesce(records_in, 0.0) AS sent, coalesce(rows_loaded, 0.0) AS loaded,
       coalesce(records_in, 0.0) - coalesce(rows_loaded, 0.0) AS gap,
       CASE WHEN coalesce(records_in, 0.0) <> 0
            THEN round(100.0 * (coalesce(records_in, 0.0) - coalesce(rows_loaded, 0.0)) / coalesce(records_in, 0.0), 2) END AS divergence_pct,
       coalesce(records_in, 0.0) > 0 AND coalesce(rows_loaded, 0.0) = 0 AS in_failure
FROM per WHERE records_in IS NOT NULL OR rows_loaded IS NOT NULL
"""


def metric_findings(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute buckets with errors, throttles or lag beyond limits."""
    return monitoring.metric_findings(_points(spark, root))


METRIC_FINDINGS_SQL = f"""
WITH {POINTS_CTE}
SELECT component, period_start AS bucket_start, 'ERRORS' AS finding, errors AS value FROM per WHERE errors > 0
UNION ALL SELECT component, period_start, 'THROTTLES', throttles FROM per WHERE throttles > 0
UNION ALL SELECT component, period_start, CASE WHEN max_lag >= 900 THEN 'CRITICAL' ELSE 'DELAYED' END, max_lag
 FROM per WHERE max_lag > 600
"""


def alarm_evaluation(spark: SparkSession, root: str, start: datetime = ALARM_START,
                     end: datetime = ALARM_END) -> DataFrame:
    """Loader alarms that fire after consecutive breaching periods."""
    return monitoring.evaluate_alarms(_points(spark, root), start, end)


_S0 = f"TIMESTAMP '{ALARM_START:%Y-%m-%d %H:%M:%S}'"
ALARM_EVALUATION_SQL = f"""
WITH pts AS (SELECT DISTINCT metric, component, ts, value FROM metric_points WHERE value IS NOT NULL),
comps AS (SELECT DISTINCT component FROM metric_points),
g5 AS (SELECT component, {_S0} + i * INTERVAL 300 SECOND AS p FROM comps, range(576) t(i)),
g1 AS (SELECT component, {_S0} + i * INTERVAL 60 SECOND AS p FROM comps, range(2880) t(i)),
g10 AS (SELECT component, {_S0} + i * INTERVAL 600 SECOND AS p FROM comps, range(288) t(i)),
rl AS (SELECT component, make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS p, sum(value) AS v
       FROM pts WHERE metric = 'rows_loaded' GROUP BY ALL),
er AS (SELECT component, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS p, sum(value) AS v
       FROM pts WHERE metric = 'errors' GROUP BY ALL),
mi AS (SELECT component, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS m,
              sum(value) FILTER (WHERE metric = 'records_in') AS ri, sum(value) FILTER (WHERE metric = 'rows_loaded') AS lo
       FROM pts GROUP BY ALL),
dv AS (SELECT component, make_timestamp((epoch_us(m) // 600000000) * 600000000) AS p,
              max(100.0 * (ri - coalesce(lo, 0.0)) / ri) AS d FROM mi WHERE ri > 0 GROUP BY ALL),
b5 AS (SELECT g5.component, g5.p, coalesce(rl.v < 1, true) AS b FROM g5 LEFT JOIN rl USING (component, p)),
b5w AS (SELECT *, lag(b) OVER (PARTITION BY component ORDER BY p) AS pb FROM b5)
SELECT 'no_rows_loaded' AS alarm, component, p AS period_start FROM b5w WHERE b AND pb
UNION ALL SELECT 'high_errors', g1.component, g1.p FROM g1 JOIN er USING (component, p) WHERE er.v > 5
UNION ALL SELECT 'divergence', g10.component, g10.p FROM g10 JOIN dv USING (component, p) WHERE dv.d > 5
"""


def change_correlation(spark: SparkSession, root: str, lookback_hours: int = 24) -> DataFrame:
    """Each metric anomaly with the latest earlier deployment of its component."""
    anoms = monitoring.anomalies(_points(spark, root))
    return monitoring.correlate_changes(anoms, read_table(spark, root, "deployments"),
                                        timedelta(hours=lookback_hours))


CHANGE_CORRELATION_SQL = f"""
WITH {POINTS_CTE},
a AS (SELECT component, period_start AS bucket_start FROM per WHERE errors > 0 OR max_lag > 600),
d AS (SELECT DISTINCT * FROM deployments),
c AS (SELECT a.component, a.bucket_start, d.deploy_id, d.version, d.changed_at,
             row_number() OVER (PARTITION BY a.component, a.bucket_start ORDER BY d.changed_at DESC, d.deploy_id DESC) AS rn
      FROM a LEFT JOIN d ON d.component = a.component AND d.changed_at <= a.bucket_start
                         AND d.changed_at >= a.bucket_start - INTERVAL 24 HOUR)
SELECT component, bucket_start, deploy_id, version, changed_at,
       CAST(floor((epoch_us(bucket_start) - epoch_us(changed_at)) / 60000000) AS BIGINT) AS minutes_before
FROM c WHERE rn = 1
"""


def incident_forensics(spark: SparkSession, root: str) -> DataFrame:
    """Per component: failure window, rows lost, first anomaly, suspect deployment."""
    return monitoring.incident_forensics(_points(spark, root), read_table(spark, root, "deployments"))


INCIDENT_FORENSICS_SQL = f"""
WITH {POINTS_CTE},
f AS (SELECT component,
             min(period_start) FILTER (WHERE coalesce(records_in, 0) > 0 AND coalesce(rows_loaded, 0) = 0) AS failure_start,
             max(period_start) FILTER (WHERE coalesce(records_in, 0) > 0 AND coalesce(rows_loaded, 0) = 0) + INTERVAL 300 SECOND AS failure_end,
             sum(records_in) FILTER (WHERE coalesce(records_in, 0) > 0 AND coalesce(rows_loaded, 0) = 0) AS lost_rows,
             min(period_start) FILTER (WHERE errors > 0 OR max_lag > 600) AS first_anomaly
      FROM per GROUP BY component),
d AS (SELECT DISTINCT * FROM deployments),
s AS (SELECT f.component, d.version, d.changed_at,
             row_number() OVER (PARTITION BY f.component ORDER BY d.changed_at DESC, d.deploy_id DESC) AS rn
      FROM f JOIN d ON d.component = f.component AND d.changed_at <= f.failure_start
                    AND d.changed_at >= f.failure_start - INTERVAL 24 HOUR)
SELECT f.component, f.failure_start, f.failure_end, f.lost_rows, f.first_anomaly,
       s.version AS suspect_version, s.changed_at AS deployed_at
FROM f LEFT JOIN (SELECT * FROM s WHERE rn = 1) s USING (component)
WHERE f.failure_start IS NOT NULL
"""


def slo_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Each pipeline run against freshness, quality, row-count and runtime objectives."""
    return monitoring.evaluate_slos(read_table(spark, root, "pipeline_runs"))


SLO_EVALUATION_SQL = """
WITH r AS (SELECT *, avg(rows_in) OVER (PARTITION BY pipeline) AS avg_rows,
                  (epoch_us(started_at) - epoch_us(newest_data)) / 3.6e9 AS fh,
                  CASE WHEN rows_in <> 0 THEN 100.0 * rows_passed / rows_in END AS qp,
                  (epoch_us(ended_at) - epoch_us(started_at)) / 3.6e9 * 60 AS rm
           FROM pipeline_runs)
SELECT run_id, pipeline, fh AS freshness_hours, coalesce(fh <= 24, false) AS fresh_ok,
       qp AS quality_pct, coalesce(qp >= 99.9, false) AS quality_ok,
       coalesce(rows_in >= 0.8 * avg_rows AND rows_in <= 1.2 * avg_rows AND rows_in <> 0, false) AS rows_ok,
       rm AS runtime_min, coalesce(rm <= 120, false) AS runtime_ok,
       coalesce(fh <= 24, false) AND coalesce(qp >= 99.9, false)
         AND coalesce(rows_in >= 0.8 * avg_rows AND rows_in <= 1.2 * avg_rows AND rows_in <> 0, false)
         AND coalesce(rm <= 120, false) AS all_ok
FROM r
"""


def error_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs grouped by stack-trace fingerprint, with the latest fix that worked."""
    return monitoring.fingerprint_errors(read_table(spark, root, "pipeline_runs"))


ERROR_FINGERPRINTS_SQL = """
WITH l AS (SELECT *, list_filter(list_transform(string_split(error_text, chr(10)), lambda x: trim(x)), lambda x: x <> '') AS ls
           FROM pipeline_runs WHERE error_text IS NOT NULL),
c AS (SELECT *, ls[-1] AS exc,
             list_filter(ls, lambda x: NOT (starts_with(x, 'File ') OR starts_with(x, '~') OR starts_with(x, '^')
                                            OR starts_with(x, 'Traceback'))) AS code FROM l),
f AS (SELECT *, left(md5(exc || ' | ' || CASE WHEN len(code) >= 2 THEN code[-2] ELSE '' END), 12) AS fingerprint FROM c)
SELECT fingerprint, count(*) AS runs, min(started_at) AS first_seen, max(started_at) AS last_seen,
       arg_max(exc, (started_at, run_id)) AS exception,
       arg_max(fix_note, run_id) FILTER (WHERE fix_worked) AS latest_fix
FROM f GROUP BY fingerprint
"""


def alert_rollup(spark: SparkSession, root: str, split: datetime = SPLIT_TS) -> DataFrame:
    """CRITICAL, WARNING and INFO alerts from run objectives, merchant failure
    rates and value-set drift, in one table."""
    slo = monitoring.evaluate_slos(read_table(spark, root, "pipeline_runs"))
    landing = read_table(spark, root, "txn_landing")
    perf = marts.merchant_performance(clean.silver(landing), read_table(spark, root, "merchant_master"), daily=False)
    from pyspark.sql import functions as F

    drift = quality.value_set_drift(landing, F.col("landed_at") < F.lit(split), ("payment_method", "status"))
    return monitoring.raise_alerts(slo, perf, drift)


def lineage_impact(spark: SparkSession, root: str, seeds: DataFrame | None = None) -> DataFrame:
    """Columns downstream of sensitive seed columns, with shortest distance."""
    edges = read_table(spark, root, "lineage_edges")
    return monitoring.lineage_impact(edges, seeds if seeds is not None else monitoring.default_seeds(edges))


LINEAGE_IMPACT_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT source_table AS t, source_column AS c, target_table AS nt, target_column AS nc
                     FROM lineage_edges),
s AS (SELECT DISTINCT source_table AS st, source_column AS sc FROM lineage_edges
      WHERE starts_with(source_table, 'raw_') AND source_column IN ('email', 'phone', 'pan_number')),
n AS (SELECT count(*) AS k FROM (SELECT t, c FROM e UNION SELECT nt, nc FROM e)),
r(st, sc, t, c, depth) AS (
  SELECT st, sc, st, sc, 0 FROM s
  UNION
  SELECT r.st, r.sc, e.nt, e.nc, r.depth + 1 FROM r JOIN e ON e.t = r.t AND e.c = r.c
  WHERE r.depth < (SELECT k FROM n))
SELECT t AS table_name, c AS column_name, CAST(min(depth) AS INTEGER) AS depth,
       count(DISTINCT (st, sc)) AS seeds_reaching
FROM r GROUP BY t, c
"""
