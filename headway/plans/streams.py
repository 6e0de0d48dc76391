"""Streaming jobs: read the arrivals table of a data root as a file stream and keep the
hourly route, stop or system rollup current, or read the buses' reports and keep expected arrivals."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from headway.plans.ingest import SERVICE_DATE, resolved_calls
from headway.plans.workspace import run_folder
from headway.session import prepare_session
from headway.sources.feed import table_path
from headway.sources.observed import parse_reports
from headway.streaming.expected import read_board, start_expected_arrivals
from headway.streaming.hourly import read_stream_sink, start_hourly_stream

BOARD_TIME = dt.datetime(2024, 3, 12, 18)


def arrival_stream(spark: SparkSession, folder: str, name: str = "bus_arrivals", files_per_batch: int | None = None) -> DataFrame:
    """The arrivals table in ``folder`` as a file stream (one file per batch when
    ``files_per_batch`` is 1).  A table stored as one file is streamed from its
    folder with a file-name filter."""
    prepare_session(spark)
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = path[len("file://") :] if path.startswith("file://") else path
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def run_hourly_stream(spark: SparkSession, root: str, key: str | None, folder: str | None = None) -> DataFrame:
    """Stream the arrivals of ``root`` into a rollup sink until caught up; returns the sink rows."""
    folder = folder or run_folder(spark, f"stream-{key or 'system'}")
    sink, checkpoint = f"{folder}/rollup", f"{folder}/checkpoint"
    query = start_hourly_stream(spark, arrival_stream(spark, root), key, sink, checkpoint)
    query.awaitTermination()
    return read_stream_sink(spark, sink, key)


def stream_route_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The hourly route rollup kept by a stream over the arrivals."""
    return run_hourly_stream(spark, root, "route_id")


def stream_stop_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The hourly stop rollup kept by a stream over the arrivals."""
    return run_hourly_stream(spark, root, "stop_id")


def stream_system_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The hourly system rollup kept by a stream over the arrivals."""
    return run_hourly_stream(spark, root, None)


def stream_expected_arrivals(spark: SparkSession, root: str, now: dt.datetime = BOARD_TIME, folder: str | None = None) -> DataFrame:
    """When buses under way at ``now`` should reach the stops ahead of them, kept by a stream over their reports."""
    folder = folder or run_folder(spark, "expected")
    # Stored once, as every batch looks calls up.
    resolved_calls(spark, root).write.parquet(f"{folder}/calls")
    calls = spark.read.parquet(f"{folder}/calls")
    reports = parse_reports(arrival_stream(spark, root, "feed_observed_times"), SERVICE_DATE)
    start_expected_arrivals(reports, calls, now, f"{folder}/board", f"{folder}/checkpoint").awaitTermination()
    return read_board(spark, f"{folder}/board", now)
