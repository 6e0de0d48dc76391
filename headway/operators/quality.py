"""Data-quality checks: quarantine of feed lines, foreign-key breaks in the fact
table and broken derived columns.

All checks are joins and projections over whole tables; none collects rows.
Lookups against dimension tables carry a constant ``True`` marker so that a
left join answers "is this key known?" with one hash probe per row, and the
dimension side (one row per key) is small enough for adaptive execution to
broadcast by its measured size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.sources import dimensions as dims
from headway.sources.stop_times import validate_stop_times

SOURCES = ("routes", "stops", "trips", "calendar", "stop_times")


def _held_back_dimension(validated: DataFrame, key: str, source: str) -> DataFrame:
    """Invalid lines with their reason, plus valid lines that lose to an earlier valid line."""
    invalid = validated.where(F.col("reason").isNotNull()).select("line_no", "reason")
    winners = dims.winning_lines(validated, key).withColumnRenamed("line_no", "_winner")
    repeats = (
        validated.where(F.col("reason").isNull())
        .join(winners, key)
        .where(F.col("line_no") != F.col("_winner"))
        .select("line_no", F.lit(dims.DUPLICATE_KEY).alias("reason"))
    )
    return invalid.unionByName(repeats).select(F.lit(source).alias("source"), "line_no", "reason")


def rejected_feed_rows(
    feed_routes: DataFrame,
    feed_stops: DataFrame,
    feed_trips: DataFrame,
    feed_calendar: DataFrame,
    feed_stop_times: DataFrame,
    service_date: dt.date | str,
) -> DataFrame:
    """Every feed line that does not become a table row, with the reason.

    Dimension lines: missing field, bad integer, bad coordinate, duplicate key,
    and for trips also unknown route (a winning line whose route did not load).
    Stop_times lines: missing field, unknown trip, unknown stop, bad arrival
    time.  Per source, lines = written rows + held-back lines.
    """
    routes_v = dims.validate_routes(feed_routes)
    stops_v = dims.validate_stops(feed_stops)
    trips_v = dims.validate_trips(feed_trips)
    calendar_v = dims.validate_calendar(feed_calendar)
    route_keys = dims.winning_lines(routes_v, "route_id").select("route_id")
    stop_keys = dims.winning_lines(stops_v, "stop_id").select("stop_id")
    trips = dims.first_valid_per_key(trips_v, "trip_id", ("trip_id", "route_id", "line_no"))
    unknown_route = trips.join(route_keys, "route_id", "left_anti").select(
        F.lit("trips").alias("source"), "line_no", F.lit(dims.UNKNOWN_ROUTE).alias("reason")
    )
    loaded = trips.join(route_keys, "route_id", "left_semi").select("trip_id", "route_id")
    calls = validate_stop_times(feed_stop_times, loaded, stop_keys, service_date)
    call_rejects = calls.where(F.col("reason").isNotNull()).select(
        F.lit("stop_times").alias("source"), "line_no", "reason"
    )
    parts = [
        _held_back_dimension(routes_v, "route_id", "routes"),
        _held_back_dimension(stops_v, "stop_id", "stops"),
        _held_back_dimension(trips_v, "trip_id", "trips"),
        unknown_route,
        _held_back_dimension(calendar_v, "service_id", "calendar"),
        call_rejects,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_arrivals(arrivals: DataFrame, loaded_trips: DataFrame, stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Arrival rows with an unknown trip, stop or route, or whose route differs
    from its loaded trip's route.  Ids match exactly; a NULL id is never flagged."""
    trip_lookup = loaded_trips.select("trip_id", F.col("route_id").alias("_trip_route"), F.lit(True).alias("_trip"))
    stop_lookup = stops.select("stop_id", F.lit(True).alias("_stop"))
    route_lookup = routes.select("route_id", F.lit(True).alias("_route"))
    joined = (
        arrivals.select("arrival_id", "trip_id", "stop_id", "route_id")
        .join(trip_lookup, "trip_id", "left")
        .join(stop_lookup, "stop_id", "left")
        .join(route_lookup, "route_id", "left")
    )
    flags = joined.select(
        "arrival_id",
        (F.col("trip_id").isNotNull() & F.col("_trip").isNull()).alias("unknown_trip"),
        (F.col("stop_id").isNotNull() & F.col("_stop").isNull()).alias("unknown_stop"),
        (F.col("route_id").isNotNull() & F.col("_route").isNull()).alias("unknown_route"),
        F.coalesce(F.col("_trip").isNotNull() & (F.col("_trip_route") != F.col("route_id")), F.lit(False)).alias(
            "route_mismatch"
        ),
    )
    return flags.where(F.col("unknown_trip") | F.col("unknown_stop") | F.col("unknown_route") | F.col("route_mismatch"))


def check_arrival_invariants(arrivals: DataFrame, loaded_trips: DataFrame) -> DataFrame:
    """One row per (arrival, broken rule): ``actual_time`` is not scheduled time
    plus the delay (or exactly one of them is NULL), ``is_delayed`` differs from
    ``delay_seconds > 300`` (NULL delay needs a NULL flag), or ``route`` differs
    from the loaded trip's route."""
    trip_lookup = loaded_trips.select("trip_id", F.col("route_id").alias("_trip_route"), F.lit(True).alias("_trip"))
    joined = arrivals.join(trip_lookup, "trip_id", "left")
    expected = F.col("scheduled_time") + F.make_dt_interval(secs=F.col("delay_seconds").cast("decimal(18,6)"))
    actual_broken = (F.col("actual_time").isNull() != F.col("delay_seconds").isNull()) | F.coalesce(
        F.col("actual_time") != expected, F.lit(False)
    )
    delayed_broken = ~F.col("is_delayed").eqNullSafe(F.col("delay_seconds") > 300)
    route_broken = F.col("_trip").isNotNull() & ~F.col("route_id").eqNullSafe(F.col("_trip_route"))
    rules = F.array_compact(
        F.array(
            F.when(actual_broken, F.lit("actual_time")),
            F.when(delayed_broken, F.lit("is_delayed")),
            F.when(route_broken, F.lit("route")),
        )
    )
    return joined.select("arrival_id", F.explode(rules).alias("rule"))
