"""Loader monitoring: period buckets, load gaps, findings, alarms, change
correlation, incident forensics, run objectives, error fingerprints, alerts
and lineage impact."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.session import cut_lineage


def floor_ts(c: str | Column, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch (exact, in microseconds)."""
    c = F.col(c) if isinstance(c, str) else c
    us = F.unix_micros(c.cast("timestamp"))
    step = seconds * 1_000_000
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def clean_points(points: DataFrame) -> DataFrame:
    """Repeated identical points count once; NULL values are ignored."""
    return points.where(F.col("value").isNotNull()).dropDuplicates(["metric", "component", "ts", "value"])


def _m(name: str) -> Column:
    return F.col("metric") == name


def period_sums(points: DataFrame, seconds: int) -> DataFrame:
    """Per (component, period): sums of records_in, rows_loaded, errors and
    throttles, max delivery lag, and whether each metric had a point."""
    p = clean_points(points).withColumn("period_start", floor_ts("ts", seconds))
    v = F.col("value")
    return p.groupBy("component", "period_start").agg(
        F.sum(F.when(_m("records_in"), v)).alias("records_in"),
        F.sum(F.when(_m("rows_loaded"), v)).alias("rows_loaded"),
        F.sum(F.when(_m("errors"), v)).alias("errors"),
        F.sum(F.when(_m("throttles"), v)).alias("throttles"),
        F.max(F.when(_m("delivery_lag_s"), v)).alias("max_lag"),
    )


def load_gaps(points: DataFrame, seconds: int = 300) -> DataFrame:
    """Records sent against rows loaded per component and period."""
    s = period_sums(points, seconds).where(F.col("records_in").isNotNull() | F.col("rows_loaded").isNotNull())
    sent = F.coalesce("records_in", F.lit(0.0))
    loaded = F.coalesce("rows_loaded", F.lit(0.0))
    return s.select(
        "component", "period_start", sent.alias("sent"), loaded.alias("loaded"), (sent - loaded).alias("gap"),
        F.when(sent != 0, F.round(100.0 * (sent - loaded) / sent, 2)).alias("divergence_pct"),
        ((sent > 0) & (loaded == 0)).alias("in_failure"),
    )


def metric_findings(points: DataFrame, seconds: int = 300, delayed_s: float = 600,
                    critical_s: float = 900) -> DataFrame:
    """Buckets with errors, throttles or delivery lag beyond limits."""
    s = period_sums(points, seconds)
    items = F.array(
        F.when(F.col("errors") > 0, F.struct(F.lit("ERRORS").alias("finding"), F.col("errors").alias("value"))),
        F.when(F.col("throttles") > 0, F.struct(F.lit("THROTTLES").alias("finding"), F.col("throttles").alias("value"))),
        F.when(F.col("max_lag") >= critical_s, F.struct(F.lit("CRITICAL").alias("finding"), F.col("max_lag").alias("value")))
        .when(F.col("max_lag") > delayed_s, F.struct(F.lit("DELAYED").alias("finding"), F.col("max_lag").alias("value"))),
    )
    out = s.select("component", F.col("period_start").alias("bucket_start"), F.inline(F.array_compact(items)))
    return out


@dataclass(frozen=True)
class Alarm:
    name: str
    period_s: int
    periods: int
    silence_breaches: bool


# Loader alarms: rows loaded below 1 for two 5-minute periods (silence
# breaches), errors above 5 in a minute, divergence above 5% in 10 minutes.
DEFAULT_ALARMS = (
    Alarm("no_rows_loaded", 300, 2, True),
    Alarm("high_errors", 60, 1, False),
    Alarm("divergence", 600, 1, False),
)


def _alarm_stat(points: DataFrame, alarm: Alarm) -> DataFrame:
    """(component, period_start, breach) for periods that have points."""
    if alarm.name == "no_rows_loaded":
        s = period_sums(points, alarm.period_s).where(F.col("rows_loaded").isNotNull())
        return s.select("component", "period_start", (F.col("rows_loaded") < 1).alias("breach"))
    if alarm.name == "high_errors":
        s = period_sums(points, alarm.period_s).where(F.col("errors").isNotNull())
        return s.select("component", "period_start", (F.col("errors") > 5).alias("breach"))
    if alarm.name == "divergence":
        minutes = period_sums(points, 60).where(F.col("records_in") > 0)
        div = 100.0 * (F.col("records_in") - F.coalesce("rows_loaded", F.lit(0.0))) / F.col("records_in")
        m = minutes.select("component", floor_ts("period_start", alarm.period_s).alias("period_start"), div.alias("d"))
        return m.groupBy("component", "period_start").agg((F.max("d") > 5).alias("breach"))
    raise ValueError(f"unknown alarm {alarm.name}")


def evaluate_alarms(points: DataFrame, start: datetime, end: datetime,
                    alarms: Sequence[Alarm] = DEFAULT_ALARMS) -> DataFrame:
    """Rows (alarm, component, period_start) where the period and the N-1
    before it all breach. Every component gets every period of the span,
    generated per component, so silence can breach."""
    comps = points.select("component").distinct()
    out = None
    for a in alarms:
        n_periods = int((end - start).total_seconds() // a.period_s)
        grid = comps.select("component", F.explode(F.sequence(F.lit(0), F.lit(n_periods - 1))).alias("_i")).select(
            "component",
            F.timestamp_micros(F.unix_micros(F.lit(start).cast("timestamp"))
                               + F.col("_i").cast("long") * a.period_s * 1_000_000).alias("period_start"))
        stat = _alarm_stat(points, a)
        g = grid.join(stat, ["component", "period_start"], "left")
        breach = F.coalesce("breach", F.lit(a.silence_breaches))
        w = Window.partitionBy("component").orderBy("period_start").rowsBetween(-(a.periods - 1), 0)
        g = g.withColumn("_b", breach.cast("int")).withColumn("_run", F.sum("_b").over(w)).withColumn(
            "_cnt", F.count(F.lit(1)).over(w))
        fired = g.where((F.col("_run") == a.periods) & (F.col("_cnt") == a.periods)).select(
            F.lit(a.name).alias("alarm"), "component", "period_start")
        out = fired if out is None else out.unionByName(fired)
    return out


def anomalies(points: DataFrame, seconds: int = 300, lag_s: float = 600) -> DataFrame:
    s = period_sums(points, seconds)
    return s.where((F.col("errors") > 0) | (F.col("max_lag") > lag_s)).select(
        "component", F.col("period_start").alias("bucket_start"))


def correlate_changes(anoms: DataFrame, deployments: DataFrame, lookback: timedelta = timedelta(hours=24)) -> DataFrame:
    """Pairs each anomaly with the latest deployment of the same component at
    or before it, within the look-back. An as-of join: anomalies and
    deployments are interleaved per component and the last deployment seen
    is carried forward."""
    deps = deployments.dropDuplicates().select(
        "component", F.col("changed_at").cast("timestamp").alias("_t"), F.lit(0).alias("_kind"),
        F.struct("deploy_id", "version", F.col("changed_at").cast("timestamp").alias("changed_at")).alias("_dep"),
        F.lit(None).cast("timestamp").alias("bucket_start"))
    a = anoms.select("component", F.col("bucket_start").alias("_t"), F.lit(1).alias("_kind"),
                     F.lit(None).cast(deps.schema["_dep"].dataType).alias("_dep"), "bucket_start")
    both = deps.unionByName(a)
    w = (Window.partitionBy("component").orderBy("_t", "_kind", F.col("_dep.deploy_id"))
         .rowsBetween(Window.unboundedPreceding, 0))
    carried = both.withColumn("_last", F.last("_dep", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    in_range = F.col("_last.changed_at") >= F.col("bucket_start") - F.make_dt_interval(
        secs=F.lit(lookback.total_seconds()))
    dep = F.when(in_range, F.col("_last"))
    return carried.select(
        "component", "bucket_start",
        dep["deploy_id"].alias("deploy_id"), dep["version"].alias("version"), dep["changed_at"].alias("changed_at"),
        F.floor((F.unix_micros("bucket_start") - F.unix_micros(dep["changed_at"])) / 60_000_000).cast("long")
        .alias("minutes_before"),
    )


def incident_forensics(points: DataFrame, deployments: DataFrame, seconds: int = 300,
                       lookback: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per component: failure window, rows lost, first anomaly, suspect deployment."""
    s = period_sums(points, seconds)
    failing = (F.coalesce("records_in", F.lit(0.0)) > 0) & (F.coalesce("rows_loaded", F.lit(0.0)) == 0)
    anomalous = (F.col("errors") > 0) | (F.col("max_lag") > 600)
    agg = s.groupBy("component").agg(
        F.min(F.when(failing, F.col("period_start"))).alias("failure_start"),
        F.max(F.when(failing, F.col("period_start"))).alias("_last_fail"),
        F.sum(F.when(failing, F.col("records_in"))).alias("lost_rows"),
        F.min(F.when(F.coalesce(anomalous, F.lit(False)), F.col("period_start"))).alias("first_anomaly"),
    ).where(F.col("failure_start").isNotNull())
    deps = deployments.dropDuplicates().select("component", "deploy_id", "version",
                                               F.col("changed_at").cast("timestamp").alias("changed_at"))
    cand = agg.join(deps, "component", "left").where(
        F.col("changed_at").isNull()
        | ((F.col("changed_at") <= F.col("failure_start"))
           & (F.col("changed_at") >= F.col("failure_start") - F.make_dt_interval(secs=F.lit(lookback.total_seconds())))))
    best = cand.groupBy("component").agg(
        F.max_by(F.struct("version", "changed_at"), F.struct("changed_at", "deploy_id")).alias("_d"))
    out = agg.join(best, "component", "left")
    return out.select(
        "component", "failure_start",
        (F.col("_last_fail") + F.make_dt_interval(secs=F.lit(seconds))).alias("failure_end"),
        "lost_rows", "first_anomaly",
        F.col("_d.version").alias("suspect_version"), F.col("_d.changed_at").alias("deployed_at"),
    )


def evaluate_slos(runs: DataFrame, freshness_h: float = 24, quality_pct: float = 99.9,
                  rows_band: float = 0.2, runtime_min: float = 120) -> DataFrame:
    """Per run: freshness, quality, row count against the pipeline's mean, runtime."""
    def hours(a, b):
        return (F.unix_micros(F.col(a).cast("timestamp")) - F.unix_micros(F.col(b).cast("timestamp"))) / 3.6e9

    avg_rows = F.avg("rows_in").over(Window.partitionBy("pipeline"))
    out = runs.select(
        "run_id", "pipeline",
        hours("started_at", "newest_data").alias("freshness_hours"),
        F.when(F.col("rows_in") != 0, 100.0 * F.col("rows_passed") / F.col("rows_in")).alias("quality_pct"),
        ((F.col("rows_in") >= (1 - rows_band) * avg_rows) & (F.col("rows_in") <= (1 + rows_band) * avg_rows)
         & (F.col("rows_in") != 0)).alias("rows_ok"),
        (hours("ended_at", "started_at") * 60).alias("runtime_min"),
    )
    out = out.select(
        "run_id", "pipeline", "freshness_hours",
        F.coalesce(F.col("freshness_hours") <= freshness_h, F.lit(False)).alias("fresh_ok"),
        "quality_pct", F.coalesce(F.col("quality_pct") >= quality_pct, F.lit(False)).alias("quality_ok"),
        F.coalesce("rows_ok", F.lit(False)).alias("rows_ok"),
        "runtime_min", F.coalesce(F.col("runtime_min") <= runtime_min, F.lit(False)).alias("runtime_ok"),
    )
    return out.withColumn("all_ok", F.col("fresh_ok") & F.col("quality_ok") & F.col("rows_ok") & F.col("runtime_ok"))


def fingerprint_errors(runs: DataFrame) -> DataFrame:
    """Groups stack traces by a stable fingerprint (MD5 of the exception line
    and the code line before it, paths and markers ignored) and attaches the
    latest fix that worked."""
    lines = F.filter(F.transform(F.split("error_text", "\n"), lambda x: F.trim(x)), lambda x: x != "")
    code = F.filter(lines, lambda x: ~(x.startswith("File ") | x.startswith("~") | x.startswith("^")
                                       | x.startswith("Traceback")))
    exc = F.element_at(lines, -1)
    ctx = F.when(F.size(code) >= 2, F.element_at(code, -2)).otherwise(F.lit(""))
    fp = F.substring(F.md5(F.concat_ws(" | ", exc, ctx)), 1, 12)
    rows = runs.where(F.col("error_text").isNotNull()).select(
        "run_id", "started_at", "fix_note", "fix_worked", fp.alias("fingerprint"), exc.alias("exception"))
    worked = F.coalesce(F.col("fix_worked"), F.lit(False))
    return rows.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen"),
        F.max_by("exception", F.struct("started_at", "run_id")).alias("exception"),
        F.max_by(F.when(worked, F.col("fix_note")), F.when(worked, F.col("run_id"))).alias("latest_fix"),
    )


def raise_alerts(slo: DataFrame, merchant_perf: DataFrame, drift: DataFrame,
                 failure_limit: float = 30) -> DataFrame:
    """One alert table: CRITICAL for freshness, quality or row-count breaches;
    WARNING near the runtime or quality limit, or merchants failing above the
    limit; INFO for new values of a drifting column."""
    crit = slo.select(
        F.lit("CRITICAL").alias("severity"), F.lit("slo").alias("source"),
        F.concat_ws(":", "pipeline", F.col("run_id").cast("string")).alias("subject"),
        F.concat_ws(", ",
                    F.when(~F.col("fresh_ok"), F.lit("stale input")),
                    F.when(~F.col("quality_ok"), F.lit("quality below objective")),
                    F.when(~F.col("rows_ok"), F.lit("row count outside band"))).alias("message"),
    ).where(F.col("message") != "")
    warn_runs = slo.where((F.col("runtime_min") > 0.9 * 120) | (F.col("quality_pct").between(99.9, 99.95))).select(
        F.lit("WARNING").alias("severity"), F.lit("slo").alias("source"),
        F.concat_ws(":", "pipeline", F.col("run_id").cast("string")).alias("subject"),
        F.lit("close to the runtime or quality limit").alias("message"))
    warn_merch = merchant_perf.where(F.col("failure_rate_pct") > failure_limit).select(
        F.lit("WARNING").alias("severity"), F.lit("merchant").alias("source"),
        F.coalesce(F.col("merchant_id"), F.lit("(none)")).alias("subject"),
        F.format_string("failure rate %.2f%% above %.0f%%", F.col("failure_rate_pct"), F.lit(float(failure_limit))).alias("message"))
    info = drift.where(F.col("new_values") > 0).select(
        F.lit("INFO").alias("severity"), F.lit("drift").alias("source"), F.col("column_name").alias("subject"),
        F.format_string("%d new values", F.col("new_values")).alias("message"))
    return crit.unionByName(warn_runs).unionByName(warn_merch).unionByName(info)


def lineage_impact(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every column reachable from a seed by following edges forward, with the
    fewest edges from any seed and how many seeds reach it.

    Breadth-first over (seed, node) pairs: each step joins the frontier to the
    edges and drops pairs already visited, so cycles end the search. The loop
    runs once per graph level; every level is checkpointed, so each step reads
    stable files instead of re-running all earlier levels.
    """
    e = edges.select(F.col("source_table").alias("t"), F.col("source_column").alias("c"),
                     F.col("target_table").alias("nt"), F.col("target_column").alias("nc")).distinct()
    e = cut_lineage(e)
    s = seeds.select(F.col("table_name").alias("st"), F.col("column_name").alias("sc")).distinct()
    frontier = cut_lineage(s.select("st", "sc", F.col("st").alias("t"), F.col("sc").alias("c"),
                                    F.lit(0).alias("depth")))
    visited = frontier
    while True:
        nxt = frontier.join(e, ["t", "c"]).select("st", "sc", F.col("nt").alias("t"), F.col("nc").alias("c"),
                                                  (F.col("depth") + 1).alias("depth")).distinct()
        nxt = cut_lineage(nxt.join(visited.select("st", "sc", "t", "c"), ["st", "sc", "t", "c"], "left_anti"))
        if nxt.isEmpty():
            break
        visited = cut_lineage(visited.unionByName(nxt))
        frontier = nxt
    return visited.groupBy(F.col("t").alias("table_name"), F.col("c").alias("column_name")).agg(
        F.min("depth").cast("int").alias("depth"), F.count_distinct("st", "sc").alias("seeds_reaching"))


def default_seeds(edges: DataFrame, columns: Sequence[str] = ("email", "phone", "pan_number")) -> DataFrame:
    return edges.where(F.col("source_table").startswith("raw_") & F.col("source_column").isin(*columns)).select(
        F.col("source_table").alias("table_name"), F.col("source_column").alias("column_name")).distinct()
