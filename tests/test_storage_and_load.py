"""Partitioned storage, time-range pruning, compaction and the feed loads."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from headway.functions.measures import DELAYED_SECONDS
from headway.plans import ingest, storage
from headway.plans.workspace import run_folder
from headway.sources.feed import ARRIVAL_COLUMNS, read_arrivals, read_feed_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def stored_table(spark, folder):
    path = f"{run_folder(spark, 'test-arrivals')}/bus_arrivals"
    storage.write_partitioned(read_arrivals(spark, folder), path, compression="snappy")
    return path


def _multiset(df):
    return df.groupBy(*df.columns).count()


def test_round_trip_keeps_every_row(spark, folder, stored_table):
    original = read_arrivals(spark, folder)
    back = spark.read.parquet(stored_table).select(*ARRIVAL_COLUMNS)
    assert back.count() == original.count()
    assert _multiset(back).exceptAll(_multiset(original)).count() == 0


def test_time_range_read_prunes_days(spark, stored_table):
    df = storage.read_time_range(spark, stored_table, "2024-04-15 06:00:00", "2024-04-15 10:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "scheduled_date" in partition_filters and "2024-04-15" in partition_filters
    times = [r.scheduled_time for r in df.select("scheduled_time").collect()]
    assert times and all(t.hour in (6, 7, 8, 9) for t in times)


def test_compaction_keeps_rows_and_clusters_by_route(spark, folder):
    path = f"{run_folder(spark, 'test-compact')}/bus_arrivals"
    storage.write_partitioned(read_arrivals(spark, folder), path, compression="snappy")
    before = _multiset(spark.read.parquet(path)).checkpoint()
    result = {r.scheduled_date.isoformat(): r for r in storage.compact_cold_partitions(spark, path, "2024-05-20 00:00:00").collect()}
    assert result["2024-05-12"].rewritten and not result["2024-05-13"].rewritten
    after = _multiset(spark.read.parquet(path))
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
    day = f"{path.replace('file:', '')}/scheduled_date=2024-05-01"
    for name in sorted(os.listdir(day)):
        if not name.endswith(".parquet"):
            continue
        table = pq.read_table(f"{day}/{name}", columns=["route_id", "scheduled_time"]).to_pylist()
        keys = [(r["route_id"] or "", -r["scheduled_time"].timestamp()) for r in table]
        assert keys == sorted(keys)
    again = {r.scheduled_date.isoformat(): r.row_count for r in storage.compact_cold_partitions(spark, path, "2024-05-20 00:00:00").collect()}
    assert again == {d: r.row_count for d, r in result.items()}


def test_reference_load_counts_obey_their_laws(spark, folder):
    out = run_folder(spark, "test-reference")
    report = {r.feed: r for r in ingest.load_reference(spark, folder, out).collect()}
    for feed, r in report.items():
        assert r.lines == r.accepted + r.skipped
        assert r.written == r.accepted - r.duplicates - r.orphans
        assert spark.read.parquet(f"{out}/{feed}").count() == r.written
    assert report["routes"].lines == read_feed_table(spark, folder, "routes").count()
    rerun = {r.feed: tuple(r) for r in ingest.load_reference(spark, folder, out).collect()}
    assert rerun == {f: tuple(r) for f, r in report.items()}


def test_arrivals_load_summary_and_delay_distribution(spark, folder):
    out = run_folder(spark, "test-load")
    summary = ingest.load_arrivals(spark, folder, out).collect()[0]
    resolved = ingest.resolved_calls(spark, folder).count()
    assert summary.accepted == summary.total_arrivals == resolved
    assert summary.lines == summary.accepted + summary.skipped
    n = summary.total_arrivals
    assert abs(summary.avg_delay_secs - 384) <= 2640 / math.sqrt(n) + 1
    assert abs(summary.delayed / n - 0.328) <= 1.9 / math.sqrt(n) + 0.002
    assert -120 <= summary.min_delay_secs and summary.max_delay_secs <= 3600
    stored = spark.read.parquet(f"{out}/arrivals")
    assert stored.select("arrival_id").distinct().count() == n
    broken = stored.where(
        (F.col("actual_time") != F.col("scheduled_time") + F.make_dt_interval(secs=F.col("delay_seconds").cast("decimal(18,6)")))
        | (F.col("is_delayed") != (F.col("delay_seconds") > DELAYED_SECONDS))
    )
    assert broken.count() == 0


def test_synthetic_delays_are_repeatable_and_seeded(spark, folder):
    calls = ingest.resolved_calls(spark, folder)
    a = ingest.impute_delays(calls, 7).orderBy("line_no").collect()
    b = ingest.impute_delays(calls.repartition(3), 7).orderBy("line_no").collect()
    c = ingest.impute_delays(calls, 8).orderBy("line_no").collect()
    assert a == b
    assert a != c
    n = len(a)
    below = sum(1 for r in a if r.delay_seconds < 0) / n
    above = sum(1 for r in a if r.delay_seconds > 1800) / n
    assert abs(below - 0.1488) <= 1.5 / math.sqrt(n) + 0.002
    assert abs(above - 0.05) <= 0.9 / math.sqrt(n) + 0.002


def test_capped_load_counts_only_lines_before_the_cut(spark, folder):
    out = run_folder(spark, "test-capped")
    summary = ingest.load_arrivals(spark, folder, out, cap=1000).collect()[0]
    assert summary.accepted == summary.total_arrivals == 1000
    calls = ingest.resolved_calls(spark, folder).orderBy("line_no").limit(1000).collect()
    last_line = calls[-1].line_no
    rejected_before = read_feed_table(spark, folder, "stop_times").where(F.col("line_no") < last_line).count() - 999
    assert summary.skipped == rejected_before


def _bytes_on_disk(path: str) -> dict[str, int]:
    local = path.replace("file:", "")
    sizes: dict[str, int] = {}
    for day in os.listdir(local):
        if not day.startswith("scheduled_date="):
            continue
        folder = f"{local}/{day}"
        sizes[day.split("=", 1)[1]] = sum(
            os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder) if f.endswith(".parquet")
        )
    return sizes


def test_storage_savings_matches_the_files_on_disk(spark, folder):
    path = f"{run_folder(spark, 'test-savings')}/bus_arrivals"
    storage.write_partitioned(read_arrivals(spark, folder), path, compression="snappy")
    before_disk = _bytes_on_disk(path)
    before = storage.file_sizes(spark, path).checkpoint()
    storage.compact_cold_partitions(spark, path, "2024-05-20 00:00:00")
    after_disk = _bytes_on_disk(path)
    report = storage.storage_savings(before, storage.file_sizes(spark, path)).collect()
    days = {r.scheduled_date.isoformat(): r for r in report if r.scope == "day"}
    assert {d: r.bytes_before for d, r in days.items()} == before_disk
    assert {d: r.bytes_after for d, r in days.items()} == after_disk
    overall = [r for r in report if r.scope == "overall"][0]
    assert overall.bytes_before == sum(before_disk.values()) and overall.bytes_after == sum(after_disk.values())
    assert abs(overall.saved_pct - (1 - overall.bytes_after / overall.bytes_before) * 100) <= 0.05
    assert days["2024-05-20"].bytes_after == days["2024-05-20"].bytes_before
