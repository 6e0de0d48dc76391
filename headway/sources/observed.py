"""Measured delays: matching the buses' own arrival reports to the timetable's calls.

A report names its call by trip, stop and position on the trip.  Buses report late, twice, or with
broken fields, so reports are parsed like timetable lines; of several for one call the first that came in
counts, and lines that say nothing about any call are held back with a reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.clock import clock_timestamp_sql
from headway.functions.text import sequence_sql, strip_sql
from headway.sources.dimensions import MISSING_FIELD

CALL = ("trip_id", "stop_id", "stop_sequence")
BAD_TIME = "bad observed time"
NO_CALL = "no such call"


def parse_reports(feed: DataFrame, service_date: dt.date | str) -> DataFrame:
    """Every report line with its call, ``reported_time`` on the service date, and ``reason`` (NULL if it can be used)."""
    missing = " OR ".join(f"{c} IS NULL" for c in (*CALL, "observed_time"))
    parsed = feed.selectExpr(
        "line_no",
        f"{strip_sql('trip_id')} AS trip_id",
        f"{strip_sql('stop_id')} AS stop_id",
        f"{sequence_sql('stop_sequence')} AS stop_sequence",
        f"{clock_timestamp_sql('observed_time', service_date)} AS reported_time",
        f"({missing}) AS missing",
    )
    reason = F.when(F.col("missing"), MISSING_FIELD).when(F.col("reported_time").isNull(), BAD_TIME)
    return parsed.select("line_no", *CALL, "reported_time", reason.alias("reason"))


def with_reported_delay(calls: DataFrame, reports: DataFrame) -> DataFrame:
    """``calls`` with ``delay_seconds``: the first report's time minus the scheduled one, NULL for calls never reported.

    Repeated timetable lines all get the delay of their call.
    """
    first = reports.where("reason IS NULL").groupBy(*CALL).agg(F.min_by("reported_time", "line_no").alias("reported_time"))
    delay = F.expr("CAST(unix_seconds(reported_time) - unix_seconds(scheduled_time) AS INT)")
    return calls.join(first, list(CALL), "left").withColumn("delay_seconds", delay).select(*calls.columns, "delay_seconds")


def held_back(reports: DataFrame, calls: DataFrame) -> DataFrame:
    """``line_no, reason`` of the report lines that can't be used or that fit none of the ``calls``."""
    known = calls.select(*CALL).distinct().withColumn("known", F.lit(True))
    reason = F.coalesce("reason", F.when(F.col("known").isNull(), NO_CALL))
    return reports.join(known, list(CALL), "left").select("line_no", reason.alias("reason")).where("reason IS NOT NULL")
