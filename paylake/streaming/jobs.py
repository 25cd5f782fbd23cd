"""Structured Streaming forms of the feed and metric jobs.

Sources are the landed tables read as file streams; sinks are Parquet folders
written from ``foreachBatch`` so that a retried micro-batch replaces its own
output (or is skipped by the key merge) and a restart resumes from the
checkpoint. ``trigger(availableNow=True)`` processes what has landed and stops.

Nothing is held in the memory of a running stream. Metrics are added up per batch
and merged when read, so a line counts however late it lands. Tables that a batch
must look things up in are partitioned by a hash of the key, and the batch reads
only the partitions of its own keys.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.columns import MONEY, plain_number, upper_trim
from paylake.operators import feeds
from paylake.sources import feed as fd
from paylake.sources import sinks
from paylake.sources.tables import table_path

KEY_BUCKETS = 64  # partitions of tables that batches look keys up in

# Columns of the tables that batches write, each partitioned by _batch.
_PERIODS = "start timestamp, end timestamp, merchant_id string, lines long, gmv decimal(28,2), _batch long"
_SLIDES = "merchant_name string, slide struct<start:timestamp,end:timestamp>, records long, value decimal(28,2), _batch long"
_RECORDS = "transaction_id string, event_time timestamp, record struct<file_path:string,position:int>, _batch long"
_LOADED = ("transaction_id string, merchant_name string, merchant_city string, category string, amount decimal(18,2), currency string, "
           "transaction_date date, status string, customer_id string, payment_method string, _batch long, _bucket int")


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table (file or folder) as a stream, with the batch schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, p = sinks._fs(spark, path)
    if fs.isFile(p):
        # The file source watches folders: watch the file's folder for that name.
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _replace_batch(df: DataFrame, batch_id: int, path: str, *by: str) -> None:
    """Writes what a batch yields; a retried batch replaces its own rows only."""
    df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("_batch", *by).parquet(path)


def _table(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """What all batches wrote so far; no rows before the first one."""
    return spark.read.schema(columns).parquet(path) if sinks.path_exists(spark, path) else spark.createDataFrame([], columns)


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")


def _earlier(spark: SparkSession, path: str, columns: str, keys: DataFrame, batch_id: int) -> DataFrame:
    """What earlier batches wrote to the buckets that ``keys`` (with ``_bucket``) touch."""
    touched = [r[0] for r in keys.select("_bucket").distinct().collect()]  # KEY_BUCKETS numbers at most
    return _table(spark, path, columns).where(F.col("_bucket").isin(touched) & (F.col("_batch") < batch_id))


def stream_period_metrics(spark: SparkSession, source: str, out: str, seconds: int = 300,
                          max_files: int | None = None) -> DataFrame:
    """Tumbling windows over landed lines: lines, completed value and distinct
    merchants. Each batch adds its share per window and merchant."""
    target = os.path.join(out, "period_metrics")
    value = F.when(upper_trim("status") == "COMPLETED", plain_number("amount"))

    def add(batch: DataFrame, batch_id: int) -> None:
        window = F.window(F.col("landed_at").cast("timestamp"), f"{seconds} seconds")
        shares = batch.groupBy(window.alias("w"), "merchant_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(value).alias("gmv"))
        _replace_batch(shares.select("w.start", "w.end", "merchant_id", "lines", "gmv"), batch_id, target)

    _run(read_stream(spark, source, max_files).writeStream.foreachBatch(add), os.path.join(out, "_checkpoint_period_metrics"))
    return _table(spark, target, _PERIODS).groupBy(F.col("start").alias("window_start"), F.col("end").alias("window_end")).agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("gmv"), F.lit(0)).cast(MONEY).alias("gmv"), F.count_distinct("merchant_id").alias("merchants"))


def stream_sla_exposure(spark: SparkSession, source: str, out: str, hours: int = 4, slide_hours: int = 1,
                        max_files: int | None = None) -> DataFrame:
    """Sliding windows of unloaded outage value per merchant name. Each batch adds
    its share per slide; a window is the sum of the slides it covers."""
    target = os.path.join(out, "sla_exposure")
    r = F.col("rec")
    name, amount = F.upper(F.trim(F.coalesce(fd.text(r, "merchant_name"), fd.text(r, "merchant_nm")))), fd.number(r, "amount")

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = fd.records(batch).where(F.col("file_path").startswith("bronze/outage/")).select(
            F.col("landed_at").cast("timestamp").alias("t"), F.when(name != "", name).alias("merchant_name"),
            F.when(amount > 0, amount).otherwise(F.lit(0)).alias("value")).where("merchant_name is not null")
        slides = rows.groupBy("merchant_name", F.window("t", f"{slide_hours} hours").alias("slide"))
        _replace_batch(slides.agg(F.count(F.lit(1)).alias("records"), F.sum("value").alias("value")), batch_id, target)

    _run(read_stream(spark, source, max_files).writeStream.foreachBatch(add), os.path.join(out, "_checkpoint_sla_exposure"))
    back = F.explode(F.sequence(F.lit(0), F.lit(hours // slide_hours - 1))).alias("back")
    covered = _table(spark, target, _SLIDES).select("merchant_name", "slide.start", "records", "value", back)
    start = F.col("start") - F.make_dt_interval(hours=F.col("back") * slide_hours)
    return covered.groupBy("merchant_name", start.alias("window_start")).agg(F.sum("records").alias("records"), F.sum("value").cast(MONEY).alias("exposure")).select(
        "merchant_name", "window_start", (F.col("window_start") + F.make_dt_interval(hours=F.lit(hours))).alias("window_end"), "records", "exposure")


def _kept(arrivals: DataFrame, horizon: timedelta) -> DataFrame:
    """Walks the arrivals of every ID in order and keeps one whenever the last kept
    one is more than ``horizon`` ago. Of arrivals at one time only the first counts."""
    first = arrivals.groupBy("transaction_id", "event_time").agg(F.min("record").alias("record"))
    walk = first.groupBy("transaction_id").agg(F.sort_array(F.collect_list(F.struct("event_time", "record"))).alias("walk"))
    far = F.make_dt_interval(secs=F.lit(horizon.total_seconds()))
    kept = F.aggregate(
        "walk", F.slice("walk", 1, 1),
        lambda kept, x: F.when(F.element_at(kept, -1)["event_time"] < x["event_time"] - far, F.concat(kept, F.array(x))).otherwise(kept))
    return walk.select("transaction_id", F.explode(kept).alias("kept")).select("transaction_id", "kept.*")


def stream_replay_dedup(spark: SparkSession, source: str, out: str, horizon: timedelta = timedelta(days=7),
                        max_files: int | None = None) -> DataFrame:
    """Drops feed records whose ID was already kept within the replay horizon.

    Files may land in any order. An older file can change which later records of
    an ID should have been kept, so a batch walks all arrivals of the IDs it brings
    again, and its choice replaces earlier ones. Arrivals are kept as a narrow
    table of times, one row per ID and time. Records without an ID are all kept.
    """
    arrived, chosen, unnamed = (os.path.join(out, n) for n in ("arrivals", "chosen", "unnamed"))

    def walk(batch: DataFrame, batch_id: int) -> None:
        rows = fd.records(batch).select(
            F.coalesce(F.trim(fd.text("rec", "transaction_id")), F.lit("")).alias("transaction_id"), F.col("landed_at").cast("timestamp").alias("event_time"),
            F.struct("file_path", F.col("position").cast("int").alias("position")).alias("record"), fd.text("rec", "transaction_id").isNull().alias("missing"))
        _replace_batch(rows.where("transaction_id = ''"), batch_id, unnamed)
        new = rows.where("transaction_id != ''").drop("missing").groupBy("transaction_id", "event_time").agg(F.min("record").alias("record")).withColumn("_bucket", _bucket("transaction_id"))
        _replace_batch(new, batch_id, arrived, "_bucket")
        new = _table(spark, arrived, f"{_RECORDS}, _bucket int").where(F.col("_batch") == batch_id)
        past = _earlier(spark, arrived, f"{_RECORDS}, _bucket int", new, batch_id).join(new.select("transaction_id").distinct(), "transaction_id", "left_semi")
        _replace_batch(_kept(new.unionByName(past), horizon), batch_id, chosen)

    _run(read_stream(spark, source, max_files).writeStream.foreachBatch(walk), os.path.join(out, "_checkpoint_replay_dedup"))
    choices = _table(spark, chosen, _RECORDS)
    latest = choices.groupBy("transaction_id").agg(F.max("_batch").alias("_batch"))
    blank = _table(spark, unnamed, f"{_RECORDS}, missing boolean").withColumn("transaction_id", F.when(~F.col("missing"), F.col("transaction_id")))
    result = choices.join(latest, ["transaction_id", "_batch"]).select("record", "transaction_id", "event_time").unionByName(blank.select("record", "transaction_id", "event_time"))
    return result.select("record.*", "transaction_id", "event_time")


def stream_feed_load(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Continuously loads newly landed feed files into a keyed target.

    Each micro-batch is repaired and gated; failing records are quarantined
    under the batch's own partition (a retry replaces it); passing records
    whose ID is not yet in the target are merged, the first copy per ID by
    (landed_at, file_path, position). A retried batch finds its IDs already
    loaded, so every record loads exactly once across restarts. The target is
    partitioned by a hash of the ID, and a batch reads only the partitions that its
    own IDs fall into.
    """
    target = os.path.join(out, "target")
    stream = read_stream(spark, source, max_files)

    def load(batch: DataFrame, batch_id: int) -> None:
        recs = fd.records(batch)
        keys = recs.select(F.trim(fd.text("rec", "transaction_id")).alias("transaction_id")).withColumn("_bucket", _bucket("transaction_id"))
        loaded, bad = feeds.replay(recs, _earlier(spark, target, _LOADED, keys, batch_id), as_of=None)
        _replace_batch(loaded.drop("_loaded_at").withColumn("_bucket", _bucket("transaction_id")), batch_id, target, "_bucket")
        if not bad.isEmpty():
            _replace_batch(bad.drop("failed"), batch_id, os.path.join(out, "quarantine"))

    _run(stream.writeStream.foreachBatch(load), os.path.join(out, "_checkpoint_feed_load"))
    return _table(spark, target, _LOADED).select(*feeds.LOADED_FIELDS)


def run_in_scratch(spark: SparkSession, root: str, table: str, job, **kw) -> DataFrame:
    """Runs a streaming job over ``table`` with a fresh output folder in the
    shared checkpoint folder."""
    return job(spark, table_path(root, table), sinks.scratch_path(spark, "stream", job.__name__), **kw)
