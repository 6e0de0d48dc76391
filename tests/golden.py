"""The hand-made 35-arrival network shared by several tests.

Six routes (r4 of type 1, the rest type 3; r6 has no trips), three stops and
six trips calling every ten minutes at s1, s2, s3, s1, s2, s3 on 2024-01-15.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from headway.sources.feed import ARRIVALS_SCHEMA

TRIPS = [
    ("t1", "r1", "08:00", [-120, -1, 0, 60, 61, 300]),
    ("t2", "r1", "08:30", [301, 900, 901, 1800, 1801, 0]),
    ("t3", "r2", "08:00", [-120, -120, -90, -60, -30, -3]),
    ("t4", "r3", "23:30", [3600, 3000, 2400, 1800, 3300, 2700]),
    ("t5", "r4", "09:00", [240, 240, 240, 240, 240, 243]),
    ("t6", "r5", "09:00", [400, 400, 400, 0, 0]),
]


def arrival_row(arrival_id, when: dt.datetime, delay, trip, stop, route, seq):
    """One arrivals row with its derived columns filled in."""
    utc = when.replace(tzinfo=dt.timezone.utc)
    actual = None if delay is None else utc + dt.timedelta(seconds=delay)
    return (arrival_id, utc, actual, delay, trip, stop, route, seq, utc, None if delay is None else delay > 300)


def golden_rows():
    rows = []
    next_id = 1
    for trip, route, start, delays in TRIPS:
        h, m = map(int, start.split(":"))
        first = dt.datetime(2024, 1, 15, h, m)
        for i, d in enumerate(delays):
            rows.append(arrival_row(next_id, first + dt.timedelta(minutes=10 * i), d, trip, ["s1", "s2", "s3"][i % 3], route, i + 1))
            next_id += 1
    return rows


def golden_arrivals(spark):
    return spark.createDataFrame(golden_rows(), ARRIVALS_SCHEMA)


def golden_routes(spark):
    data = [(f"r{i}", "A", f"r{i}", f"Route {i}", 1 if i == 4 else 3) for i in range(1, 7)]
    return spark.createDataFrame(
        data, "route_id string, agency_id string, route_short_name string, route_long_name string, route_type int"
    )


def golden_stops(spark):
    data = [(f"s{i}", f"C{i}", f"Stop {i}", Decimal(f"28.6{i}0000"), Decimal(f"77.2{i}0000"), "Z") for i in (1, 2, 3)]
    return spark.createDataFrame(
        data,
        "stop_id string, stop_code string, stop_name string, stop_lat decimal(10,6), stop_lon decimal(10,6), zone_id string",
    )
