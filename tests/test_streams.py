"""Streams whose files land late and out of order give the result of one batch."""

import json
import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from paylake.streaming import jobs


@pytest.fixture
def land(spark, tmp_path):
    """Writes rows as one file each, in the order given; the stream reads by file time."""

    def write(rows, schema, name="source"):
        folder = tmp_path / name
        for k, part in enumerate(rows):
            staged = str(tmp_path / f"{name}-{k}")
            spark.createDataFrame(part, schema).coalesce(1).write.parquet(staged)
            (found,) = [f for f in os.listdir(staged) if f.endswith(".parquet")]
            folder.mkdir(exist_ok=True)
            target = folder / f"{k:03}.parquet"
            target.write_bytes(open(os.path.join(staged, found), "rb").read())
            os.utime(target, (1_700_000_000 + k, 1_700_000_000 + k))
        return str(folder)

    return write


def test_replays_in_any_order_match_the_walk(spark, land, tmp_path):
    rng = random.Random(5)
    start = datetime(2026, 1, 1)
    files = []
    for k in range(30):  # made-up feed files: few IDs, sent again and again
        body = [{"transaction_id": rng.choice([f" T{rng.randrange(12)} ", "", None])} for _ in range(4)]
        files.append((f"f{k:02}", start + timedelta(days=rng.randrange(40)), json.dumps(body), 9))
    last, wanted = {}, set()
    for path, landed, body, _ in sorted(files, key=lambda f: (f[1], f[0])):
        for position, record in enumerate(json.loads(body)):
            key = record["transaction_id"].strip() if record["transaction_id"] is not None else None
            if not key or key not in last or last[key] < landed - timedelta(days=7):
                wanted.add((path, position, key, landed))
                if key:
                    last[key] = landed
    schema = "file_path string, landed_at timestamp, body string, size_bytes long"
    rng.shuffle(files)
    source = land([files[k : k + 5] for k in range(0, 30, 5)], schema)
    found = [tuple(r) for r in jobs.stream_replay_dedup(spark, source, str(tmp_path / "out"), max_files=2).collect()]
    assert len(found) == len(wanted) and set(found) == wanted


def test_late_lines_reach_their_window(spark, land, tmp_path):
    rng = random.Random(6)
    lines = [(datetime(2026, 1, 1) + timedelta(minutes=rng.randrange(40)), rng.choice(["10", "2.50", "x"]), rng.choice([" completed", "FAILED"]), rng.choice(["a", "b", None])) for _ in range(60)]
    schema = "landed_at timestamp, amount string, status string, merchant_id string"
    source = land([lines[k : k + 15] for k in range(0, 60, 15)], schema)
    out = str(tmp_path / "out")
    by_batches = jobs.stream_period_metrics(spark, source, out, max_files=1).collect()
    at_once = jobs.stream_period_metrics(spark, source, str(tmp_path / "once")).collect()
    assert sorted(by_batches) == sorted(at_once) and sum(r.lines for r in by_batches) == 60
    assert spark.read.parquet(os.path.join(out, "period_metrics")).select("_batch").distinct().count() == 4
    assert sorted(jobs.stream_period_metrics(spark, source, out).collect()) == sorted(at_once)  # a restart adds nothing


def test_a_batch_reads_only_its_own_buckets(spark, tmp_path):
    path = str(tmp_path / "target")
    rows = spark.range(500).select(F.col("id").cast("string").alias("transaction_id")).withColumn("_bucket", jobs._bucket("transaction_id"))
    jobs._replace_batch(rows, 0, path, "_bucket")
    keys = rows.where("transaction_id = '7'")
    found = jobs._earlier(spark, path, "transaction_id string, _batch long, _bucket int", keys, 1)
    assert found.where("transaction_id = '7'").count() == 1 and found.count() < 30
    assert jobs._earlier(spark, path, "transaction_id string, _batch long, _bucket int", keys, 0).count() == 0
