"""Window refresh of the stored rollups and the streaming rollup sink.

Refresh: late rows are picked up only inside the aligned window, emptied
buckets disappear, reruns change nothing.  Stream: one batch equals the batch
rollup, rows more than three days behind the watermark may be dropped, and a
restart from the checkpoint neither loses nor double-counts rows.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from headway.operators import rollups as ops
from headway.plans import rollups, streams
from headway.plans.storage import write_partitioned
from headway.plans.workspace import checkpoint_root
from headway.sources.feed import ARRIVALS_SCHEMA
from headway.streaming.hourly import read_stream_sink, start_hourly_stream
from tests.golden import arrival_row, golden_arrivals, golden_rows


def fresh_folder(spark, name: str) -> str:
    return f"{checkpoint_root(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def stored(spark, store, name):
    df = rollups.read_rollup(spark, store, name)
    return {tuple(r[:2]) if name != ops.SYSTEM_ROLLUP else r[0]: r for r in df.collect()}


def hour(h: int, day: int = 15) -> dt.datetime:
    return dt.datetime(2024, 1, day, h)


@pytest.fixture()
def store(spark):
    folder = fresh_folder(spark, "store")
    rollups.refresh_all_aggregates(spark, golden_arrivals(spark), folder)
    return folder


def test_initial_build_matches_direct_rollup(spark, store):
    direct = ops.system_performance_hourly(golden_arrivals(spark)).orderBy("hour_bucket").collect()
    assert rollups.read_rollup(spark, store, ops.SYSTEM_ROLLUP).orderBy("hour_bucket").collect() == direct


def test_late_row_inside_window_is_picked_up(spark, store):
    late = spark.createDataFrame([arrival_row(99, dt.datetime(2024, 1, 15, 8, 15), 30, "t9", "s1", "r1", 1)], ARRIVALS_SCHEMA)
    facts = golden_arrivals(spark).unionByName(late)
    rollups.refresh_all_aggregates(spark, facts, store, "2024-01-15 08:00:00", "2024-01-15 09:00:00")
    system = stored(spark, store, ops.SYSTEM_ROLLUP)
    assert system[hour(8)].arrivals == 16
    assert system[hour(9)].arrivals == 14 and system[hour(23)].arrivals == 3


def test_window_not_covering_the_bucket_keeps_it_stale(spark, store):
    late = spark.createDataFrame([arrival_row(99, dt.datetime(2024, 1, 15, 8, 15), 30, "t9", "s1", "r1", 1)], ARRIVALS_SCHEMA)
    facts = golden_arrivals(spark).unionByName(late)
    report = rollups.refresh_all_aggregates(spark, facts, store, "2024-01-15 08:30:00", "2024-01-15 10:00:00")
    assert report.start == hour(9) and report.end == hour(10)
    assert stored(spark, store, ops.SYSTEM_ROLLUP)[hour(8)].arrivals == 15


def test_emptied_day_disappears_and_rerun_is_stable(spark, store):
    facts = golden_arrivals(spark).where(F.to_date("scheduled_time") != F.lit("2024-01-16").cast("date"))
    rollups.refresh_all_aggregates(spark, facts, store, "2024-01-16 00:00:00", "2024-01-17 00:00:00")
    first = sorted(stored(spark, store, ops.SYSTEM_ROLLUP))
    assert hour(0, 16) not in first and len(first) == 3
    assert all(k.date() != dt.date(2024, 1, 16) for k, _ in stored(spark, store, ops.ROUTE_ROLLUP))
    rollups.refresh_all_aggregates(spark, facts, store, "2024-01-16 00:00:00", "2024-01-17 00:00:00")
    assert sorted(stored(spark, store, ops.SYSTEM_ROLLUP)) == first


def test_recent_window_bounds():
    lo, hi = rollups.align_window(dt.datetime(2024, 1, 15, 9, 30), dt.datetime(2024, 1, 18, 8, 30))
    assert (lo, hi) == (hour(10), hour(8, 18))


def _write_batches(spark, folder, batches, start=0):
    """Each batch of rows as its own Parquet file, in arrival order."""
    for i, rows in enumerate(batches, start):
        spark.createDataFrame(rows, ARRIVALS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging-{i}")
        part = [f for f in os.listdir(f"{folder}/staging-{i}") if f.endswith(".parquet")][0]
        os.link(f"{folder}/staging-{i}/{part}", f"{folder}/source/batch-{i:03d}.parquet")
        os.utime(f"{folder}/source/batch-{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def _stream(spark, folder, key):
    schema = ARRIVALS_SCHEMA
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/source")
    q = start_hourly_stream(spark, events, key, f"{folder}/sink", f"{folder}/checkpoint")
    q.awaitTermination()
    return read_stream_sink(spark, f"{folder}/sink", key)


def test_stream_in_one_batch_equals_batch_rollup(spark, tmp_path):
    folder = str(tmp_path)
    os.makedirs(f"{folder}/source")
    _write_batches(spark, folder, [golden_rows()])
    got = _stream(spark, folder, "route_id").orderBy("hour_bucket", "route_id").collect()
    assert got == ops.route_performance_hourly(golden_arrivals(spark)).orderBy("hour_bucket", "route_id").collect()


def test_stream_drops_only_rows_behind_the_watermark_and_resumes(spark, tmp_path):
    folder = str(tmp_path)
    os.makedirs(f"{folder}/source")
    rows = golden_rows()
    # Made-up late rows: 01-14 is within three days of the newest event (01-16 00:20), 01-10 is not.
    within = arrival_row(201, dt.datetime(2024, 1, 14, 12, 0), 100, "tx", "s1", "r1", 1)
    behind = arrival_row(202, dt.datetime(2024, 1, 10, 12, 0), 100, "ty", "s1", "r1", 1)
    # Spark judges late rows against the watermark of the batch before the
    # previous one, so a quiet batch sits between the first and the late rows.
    quiet = arrival_row(200, dt.datetime(2024, 1, 16, 0, 10), 5, "t4", "s1", "r3", 9)
    _write_batches(spark, folder, [rows, [quiet], [within, behind]])
    first = {r.hour_bucket: r.arrivals for r in _stream(spark, folder, None).collect()}
    assert first[hour(12, 14)] == 1
    assert hour(12, 10) not in first
    assert first[hour(8)] == 15 and first[hour(0, 16)] == 4
    # Restart with one more file: earlier batches are not counted again.
    extra = arrival_row(203, dt.datetime(2024, 1, 15, 9, 45), 10, "tz", "s2", "r2", 1)
    _write_batches(spark, folder, [[extra]], start=3)
    second = {r.hour_bucket: r.arrivals for r in _stream(spark, folder, None).collect()}
    assert second[hour(9)] == 15 and second[hour(8)] == 15 and second[hour(12, 14)] == 1 and second[hour(0, 16)] == 4


def test_stream_reads_a_day_partitioned_table(spark, tmp_path):
    write_partitioned(golden_arrivals(spark), f"{tmp_path}/bus_arrivals")
    got = streams.run_hourly_stream(spark, str(tmp_path), "stop_id", folder=f"{tmp_path}/run").orderBy("hour_bucket", "stop_id")
    want = ops.stop_performance_hourly(golden_arrivals(spark)).orderBy("hour_bucket", "stop_id")
    assert got.collect() == want.collect()


def test_refresh_reads_only_the_window_days_of_a_partitioned_table(spark, tmp_path):
    write_partitioned(golden_arrivals(spark), f"{tmp_path}/bus_arrivals")
    facts = spark.read.parquet(f"{tmp_path}/bus_arrivals")
    lo, hi = rollups.align_window("2024-01-16 00:00:00", "2024-01-17 00:00:00")
    fresh = rollups.window_rollup(facts, ops.SYSTEM_ROLLUP, lo, hi)
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "2024-01-16" in partition_filters
    assert [r.arrivals for r in fresh.collect()] == [3]


def test_each_refresh_is_logged_with_its_window_and_time(spark, store):
    rollups.refresh_all_aggregates(spark, golden_arrivals(spark), store, "2024-01-15 08:10:00", "2024-01-15 10:00:00")
    history = rollups.refresh_history(spark, store).collect()
    assert len(history) == 6
    latest = [r for r in history if r.window_start is not None]
    assert {r.rollup_name for r in latest} == {ops.ROUTE_ROLLUP, ops.STOP_ROLLUP, ops.SYSTEM_ROLLUP}
    assert all(r.window_start == hour(9) and r.window_end == hour(10) and r.seconds > 0 for r in latest)


def test_stored_rollup_writes_each_day_from_few_tasks(spark, tmp_path, data_dir):
    # Without coalescing, all shuffle partitions write; hash-partitioned rows
    # would give every task a file in nearly every day.
    arrivals = spark.read.parquet(f"{data_dir}/sf0.01/bus_arrivals.parquet")
    rollup = ops.route_performance_hourly(arrivals)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        rollups.store_rollup(rollup, str(tmp_path))
    finally:
        spark.conf.set(key, "true")
    days = [d for d in os.listdir(tmp_path) if d.startswith("bucket_date=")]
    files = sum(len([f for f in os.listdir(tmp_path / d) if f.endswith(".parquet")]) for d in days)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(days) == arrivals.select(F.to_date("scheduled_time")).distinct().count()
    assert files <= len(days) + tasks - 1
    back = spark.read.parquet(str(tmp_path)).drop("bucket_date")
    assert back.exceptAll(rollup).count() == 0 and rollup.exceptAll(back).count() == 0
