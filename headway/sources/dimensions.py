"""Validating and de-duplicating the dimension feeds.

Each feed line is validated on its own (a pure projection), then the first
valid line per trimmed key wins.  "First" is the smallest ``line_no``; an
invalid line never wins, so a later valid copy replaces an earlier broken one.
The winner is picked with ``min_by`` in a grouped aggregate, which Spark
combines map-side before the shuffle, so a key repeated millions of times
still sends one row per task across the network.

``validate_*`` keep every line and add ``reason`` (NULL for a valid line) so
that the same rules feed the typed tables, the load counts and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.text import coordinate_ok_sql, coordinate_sql, is_integer_sql, strip_sql, to_int_sql

MISSING_FIELD = "missing field"
BAD_INTEGER = "bad integer"
BAD_COORDINATE = "bad coordinate"
DUPLICATE_KEY = "duplicate key"
UNKNOWN_ROUTE = "unknown route"

ROUTE_COLUMNS = ("route_id", "agency_id", "route_short_name", "route_long_name", "route_type")
STOP_COLUMNS = ("stop_id", "stop_code", "stop_name", "stop_lat", "stop_lon", "zone_id")
TRIP_COLUMNS = ("trip_id", "route_id", "service_id", "shape_id")
DAY_COLUMNS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
CALENDAR_COLUMNS = ("service_id", *DAY_COLUMNS, "start_date", "end_date")


def _any_null(names) -> str:
    return " OR ".join(f"{n} IS NULL" for n in names)


def _trimmed(names) -> list[str]:
    return [f"{strip_sql(n)} AS {n}" for n in names]


def validate_routes(feed: DataFrame) -> DataFrame:
    """Every routes line: ``line_no``, trimmed fields, integer ``route_type``, ``reason``."""
    reason = (
        f"CASE WHEN {_any_null(ROUTE_COLUMNS)} THEN '{MISSING_FIELD}' "
        f"WHEN NOT {is_integer_sql('route_type')} THEN '{BAD_INTEGER}' END AS reason"
    )
    return feed.selectExpr(
        "line_no",
        *_trimmed(("route_id", "agency_id", "route_short_name", "route_long_name")),
        f"{to_int_sql('route_type')} AS route_type",
        reason,
    )


def validate_stops(feed: DataFrame) -> DataFrame:
    """Every stops line: ``line_no``, trimmed fields, ``decimal(10,6)`` coordinates, ``reason``."""
    reason = (
        f"CASE WHEN {_any_null(('stop_id', 'stop_code', 'stop_name', 'zone_id'))} THEN '{MISSING_FIELD}' "
        f"WHEN NOT ({coordinate_ok_sql('stop_lat')} AND {coordinate_ok_sql('stop_lon')}) THEN '{BAD_COORDINATE}' END AS reason"
    )
    return feed.selectExpr(
        "line_no",
        *_trimmed(("stop_id", "stop_code", "stop_name")),
        f"{coordinate_sql('stop_lat')} AS stop_lat",
        f"{coordinate_sql('stop_lon')} AS stop_lon",
        *_trimmed(("zone_id",)),
        reason,
    )


def validate_trips(feed: DataFrame) -> DataFrame:
    """Every trips line: ``line_no``, trimmed fields, ``reason``."""
    reason = f"CASE WHEN {_any_null(TRIP_COLUMNS)} THEN '{MISSING_FIELD}' END AS reason"
    return feed.selectExpr("line_no", *_trimmed(TRIP_COLUMNS), reason)


def validate_calendar(feed: DataFrame) -> DataFrame:
    """Every calendar line: ``line_no``, trimmed id and dates, integer day flags, ``reason``."""
    flags_ok = " AND ".join(is_integer_sql(d) for d in DAY_COLUMNS)
    reason = (
        f"CASE WHEN {_any_null(CALENDAR_COLUMNS)} THEN '{MISSING_FIELD}' "
        f"WHEN NOT ({flags_ok}) THEN '{BAD_INTEGER}' END AS reason"
    )
    return feed.selectExpr(
        "line_no",
        *_trimmed(("service_id",)),
        *[f"{to_int_sql(d)} AS {d}" for d in DAY_COLUMNS],
        *_trimmed(("start_date", "end_date")),
        reason,
    )


def first_valid_per_key(validated: DataFrame, key: str, columns) -> DataFrame:
    """One row per key: the valid line with the smallest ``line_no``."""
    others = [c for c in columns if c != key]
    winner = F.expr(f"min_by(struct({', '.join(others)}), line_no) AS _w")
    picked = validated.where("reason IS NULL").groupBy(key).agg(winner)
    return picked.selectExpr(*[key if c == key else f"_w.{c} AS {c}" for c in columns])


def winning_lines(validated: DataFrame, key: str) -> DataFrame:
    """``(key, line_no)`` of the winning line per key."""
    return validated.where("reason IS NULL").groupBy(key).agg(F.expr("min(line_no) AS line_no"))


def clean_routes(feed_routes: DataFrame) -> DataFrame:
    """The typed routes table: first valid line per trimmed ``route_id``."""
    return first_valid_per_key(validate_routes(feed_routes), "route_id", ROUTE_COLUMNS)


def clean_stops(feed_stops: DataFrame) -> DataFrame:
    """The typed stops table: first valid line per trimmed ``stop_id``."""
    return first_valid_per_key(validate_stops(feed_stops), "stop_id", STOP_COLUMNS)


def clean_trips(feed_trips: DataFrame) -> DataFrame:
    """The typed trips table: first valid line per trimmed ``trip_id`` (routes not checked)."""
    return first_valid_per_key(validate_trips(feed_trips), "trip_id", TRIP_COLUMNS)


def clean_calendar(feed_calendar: DataFrame) -> DataFrame:
    """The typed service calendar: first valid line per trimmed ``service_id``."""
    return first_valid_per_key(validate_calendar(feed_calendar), "service_id", CALENDAR_COLUMNS)


def orphan_trips(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Trips whose ``route_id`` is not a route key (exact, case-sensitive)."""
    return trips.join(routes.select("route_id"), "route_id", "left_anti").select("trip_id", "route_id")


def loaded_trips(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Trips whose route exists: the trips a feed load writes."""
    return trips.join(routes.select("route_id"), "route_id", "left_semi").select(*TRIP_COLUMNS)
