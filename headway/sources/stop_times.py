"""From raw stop_times lines to resolved timetable calls.

Three steps, each a lazy DataFrame so Catalyst fuses them into one scan:

1. :func:`validate_stop_times` parses every line and records why a line
   cannot become a call.
2. :func:`resolve_stop_time_keys` keeps calls whose trip was loaded and whose
   stop exists and attaches the trip's route.  The trips side is unique per
   key, so adaptive execution can split a hot trip's partition (skew join) or
   broadcast the trips when their measured size is small.
3. :func:`capped_stop_times` optionally keeps the first N accepted calls in
   file order, for trial loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.clock import clock_timestamp_sql
from headway.functions.text import sequence_sql, strip_sql
from headway.sources.dimensions import MISSING_FIELD

UNKNOWN_TRIP = "unknown trip"
UNKNOWN_STOP = "unknown stop"
BAD_ARRIVAL_TIME = "bad arrival time"

REQUIRED = ("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence")
CALL_COLUMNS = ("line_no", "trip_id", "stop_id", "stop_sequence", "scheduled_time", "departure_time")


def parse_stop_times(feed: DataFrame, service_date: dt.date | str) -> DataFrame:
    """Every stop_times line parsed on the service date, with ``missing`` (a
    required field is NULL) and NULL ``scheduled_time`` when the arrival time
    does not parse."""
    missing = " OR ".join(f"{c} IS NULL" for c in REQUIRED)
    return feed.selectExpr(
        "line_no",
        f"{strip_sql('trip_id')} AS trip_id",
        f"{strip_sql('stop_id')} AS stop_id",
        f"{sequence_sql('stop_sequence')} AS stop_sequence",
        f"{clock_timestamp_sql('arrival_time', service_date)} AS scheduled_time",
        f"{clock_timestamp_sql('departure_time', service_date)} AS departure_time",
        f"({missing}) AS missing",
    )


def normalize_stop_times(feed: DataFrame, service_date: dt.date | str) -> DataFrame:
    """Typed calls: lines with all required fields whose arrival time parses.
    Trips and stops are not checked; repeated lines all stay."""
    parsed = parse_stop_times(feed, service_date)
    return parsed.where("NOT missing AND scheduled_time IS NOT NULL").select(*CALL_COLUMNS)


def resolve_stop_time_keys(calls: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Calls of loaded trips at known stops, with the trip's ``route_id``."""
    trip_routes = trips.select("trip_id", "route_id")
    known = calls.join(trip_routes, "trip_id", "inner").join(stops.select("stop_id"), "stop_id", "left_semi")
    return known.select(*CALL_COLUMNS, "route_id")


def validate_stop_times(
    feed: DataFrame, trips: DataFrame, stops: DataFrame, service_date: dt.date | str
) -> DataFrame:
    """Every stop_times line with its parsed call, the trip's ``route_id`` and
    ``reason`` (NULL for an accepted line), checked in this order: missing
    field, unknown trip, unknown stop, bad arrival time."""
    parsed = parse_stop_times(feed, service_date)
    trip_routes = trips.select("trip_id", F.col("route_id"), F.lit(True).alias("_trip_known"))
    stop_keys = stops.select("stop_id", F.lit(True).alias("_stop_known"))
    joined = parsed.join(trip_routes, "trip_id", "left").join(stop_keys, "stop_id", "left")
    reason = (
        F.when(F.col("missing"), F.lit(MISSING_FIELD))
        .when(F.col("_trip_known").isNull(), F.lit(UNKNOWN_TRIP))
        .when(F.col("_stop_known").isNull(), F.lit(UNKNOWN_STOP))
        .when(F.col("scheduled_time").isNull(), F.lit(BAD_ARRIVAL_TIME))
    )
    return joined.select(*CALL_COLUMNS, "route_id", reason.alias("reason"))


def capped_stop_times(resolved: DataFrame, limit: int | None) -> DataFrame:
    """The ``limit`` accepted calls with the smallest ``line_no`` (all when fewer
    or when ``limit`` is None).

    Rather than a global sort, which funnels every task's top ``limit`` rows
    into one task, the cut-off is found from counts: lines are binned into
    ranges of ``limit`` line numbers, the bins' row counts (a small aggregate)
    locate the bin that holds the last kept row, and only that one bin, at
    most ``limit`` rows, is ordered.  Everything before it passes through a
    plain filter.
    """
    if limit is None:
        return resolved
    if limit <= 0:
        return resolved.limit(0)
    width = max(int(limit), 1)
    binned = resolved.withColumn("_bin", F.floor(F.col("line_no") / F.lit(width)))
    counts = binned.groupBy("_bin").agg(F.count(F.lit(1)).alias("_n"))
    running = counts.select(
        "_bin",
        "_n",
        F.sum("_n").over(Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
    )
    edge = running.where(F.col("_upto") >= limit).orderBy("_bin").limit(1).collect()
    if not edge:
        return resolved
    last_bin = edge[0]["_bin"]
    remaining = limit - (edge[0]["_upto"] - edge[0]["_n"])
    head = binned.where(F.col("_bin") < last_bin)
    tail = binned.where(F.col("_bin") == last_bin).orderBy("line_no").limit(int(remaining))
    return head.unionByName(tail).drop("_bin")
