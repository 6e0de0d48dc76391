"""Feed validation, trimming, first-wins de-duplication and clock-time parsing
on small hand-built feed tables covering the dirty cases."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st_

from headway.functions.rounding import round_ratio, round_ratio_long
from headway.operators import quality
from headway.sources import dimensions as dims
from headway.sources import stop_times as st

ROUTE_FIELDS = "line_no bigint, route_id string, agency_id string, route_short_name string, route_long_name string, route_type string"
STOP_FIELDS = (
    "line_no bigint, stop_id string, stop_code string, stop_name string, stop_desc string, "
    "stop_lat string, stop_lon string, zone_id string"
)
TRIP_FIELDS = "line_no bigint, route_id string, service_id string, trip_id string, trip_headsign string, shape_id string"
TIME_FIELDS = (
    "line_no bigint, trip_id string, arrival_time string, departure_time string, stop_id string, "
    "stop_sequence string, pickup_type string"
)


def test_routes_trim_validate_and_first_valid_wins(spark):
    feed = spark.createDataFrame(
        [
            (2, " R1\t", "A", "1", "One", "bus"),  # invalid first line
            (3, "R1", "A", "1b", "One later", " 3 "),  # wins
            (4, "R1", "A", "1c", "Copy", "3"),  # repeat
            (5, "R2", "A", "2", "", "+3"),  # empty name stays empty
            (6, "R3", "A", "3", "Three", "3.0"),  # bad integer
            (7, "R4", "A", None, None, None),  # short line
            (8, "r1", "A", "x", "case differs", "700"),
            (9, " R5　", "A", "5", "no-break spaces", "-1"),
            (10, "", "A", "", "", "0"),  # empty key is allowed
        ],
        ROUTE_FIELDS,
    )
    got = {r.route_id: tuple(r) for r in dims.clean_routes(feed).collect()}
    assert got == {
        "R1": ("R1", "A", "1b", "One later", 3),
        "R2": ("R2", "A", "2", "", 3),
        "r1": ("r1", "A", "x", "case differs", 700),
        "R5": ("R5", "A", "5", "no-break spaces", -1),
        "": ("", "A", "", "", 0),
    }


def test_stop_coordinates(spark):
    feed = spark.createDataFrame(
        [
            (2, "1", "C", "N", "", "28.6139395", " 77.2 ", "Z"),
            (3, "2", "C", "N", "", "", "", "Z"),
            (4, "3", "C", "N", "", "north", "77", "Z"),
            (5, "4", "C", "N", "", " ", "77", "Z"),
            (6, "5", "C", "N", "", "28,61", "77", "Z"),
            (7, "6", "C", "N", "", "1e3", "-.5", "Z"),
            (8, "7", "C", "N", "", "10000", "1", "Z"),
            (9, "8", "C", "N", "", "-0.0000005", "1", "Z"),
        ],
        STOP_FIELDS,
    )
    got = {r.stop_id: (r.stop_lat, r.stop_lon) for r in dims.clean_stops(feed).collect()}
    assert got == {
        "1": (Decimal("28.613940"), Decimal("77.200000")),
        "2": (None, None),
        "6": (Decimal("1000.000000"), Decimal("-0.500000")),
        "8": (Decimal("-0.000001"), Decimal("1.000000")),
    }


def test_orphan_trips_and_quarantine_counts(spark):
    routes = spark.createDataFrame([(2, "R1", "A", "1", "One", "3")], ROUTE_FIELDS)
    trips = spark.createDataFrame(
        [
            (2, "R1", "WK", " T1 ", "h", "S1"),
            (3, "R9", "WK", "T2", "h", "S2"),  # unknown route
            (4, "R1", "WK", "T1", "h", "S3"),  # repeat
            (5, "R1", "WK", "T3", None, None),  # short line
        ],
        TRIP_FIELDS,
    )
    clean = dims.clean_trips(trips)
    assert sorted(r.trip_id for r in clean.collect()) == ["T1", "T2"]
    assert [tuple(r) for r in dims.orphan_trips(clean, dims.clean_routes(routes)).collect()] == [("T2", "R9")]
    stops = spark.createDataFrame([(2, "S", "C", "N", "", "1", "1", "Z")], STOP_FIELDS)
    calendar = spark.createDataFrame(
        [(2, "WK", "1", "1", "1", "1", "1", "0", "0", "20240101", "20241231")],
        "line_no bigint, service_id string, monday string, tuesday string, wednesday string, thursday string, "
        "friday string, saturday string, sunday string, start_date string, end_date string",
    )
    times = spark.createDataFrame(
        [
            (2, "T1", "08:00:00", "08:00:00", "S", "1", "0"),
            (3, "T2", "08:00:00", "08:00:00", "S", "1", "0"),  # trip held back as orphan
            (4, "T1", "08:00:00", "08:00:00", "X", "1", "0"),  # unknown stop
            (5, "T1", "aa:bb:cc", "08:00:00", "S", "1", "0"),  # bad arrival time
            (6, "T1", "08:00:00", None, None, None, None),  # short line
        ],
        TIME_FIELDS,
    )
    held = {(r.source, r.line_no): r.reason for r in quality.rejected_feed_rows(routes, stops, trips, calendar, times, "2024-03-12").collect()}
    assert held == {
        ("trips", 3): "unknown route",
        ("trips", 4): "duplicate key",
        ("trips", 5): "missing field",
        ("stop_times", 3): "unknown trip",
        ("stop_times", 4): "unknown stop",
        ("stop_times", 5): "bad arrival time",
        ("stop_times", 6): "missing field",
    }


def test_clock_times_and_sequences(spark):
    feed = spark.createDataFrame(
        [
            (2, "T", "8:05:00", "08:05:00:99", "S", " 10 ", ""),
            (3, "T", "25:10:00", "bad", "S", "-1", ""),
            (4, "T", "08:75:99", "", "S", "2.0", ""),
            (5, "T", "08:15", "08:15:00", "S", "", ""),
            (6, "T", " +07 : 30 : 00 ", "08:00:00", "S", "x", ""),
        ],
        TIME_FIELDS,
    )
    got = {r.line_no: (r.scheduled_time, r.departure_time, r.stop_sequence) for r in st.normalize_stop_times(feed, "2024-03-12").collect()}
    day = dt.datetime(2024, 3, 12)
    assert got == {
        2: (day + dt.timedelta(hours=8, minutes=5), day + dt.timedelta(hours=8, minutes=5), 10),
        3: (day + dt.timedelta(days=1, hours=1, minutes=10), None, 0),
        4: (day + dt.timedelta(hours=9, minutes=16, seconds=39), None, 0),
        6: (day + dt.timedelta(hours=7, minutes=30), day + dt.timedelta(hours=8), 0),
    }


def test_parsing_stays_in_methods_that_the_jvm_compiles(spark):
    calls = st.normalize_stop_times(spark.createDataFrame([], TIME_FIELDS), "2024-03-12")
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", calls._jdf.queryExecution().explainString(mode))
    # Methods of more than 8000 bytes run interpreted.
    assert sizes and max(map(int, sizes)) < 8000


def test_cap_counts_accepted_rows_in_file_order(spark):
    calls = spark.createDataFrame([(n,) for n in (2, 5, 9, 11, 40, 41, 42)], "line_no bigint")
    assert [r.line_no for r in st.capped_stop_times(calls, 3).orderBy("line_no").collect()] == [2, 5, 9]
    assert [r.line_no for r in st.capped_stop_times(calls, 5).orderBy("line_no").collect()] == [2, 5, 9, 11, 40]
    assert st.capped_stop_times(calls, 100).count() == 7


def _half_away(n: int, d: int, places: int) -> Fraction:
    q = Fraction(abs(n) * 10**places, d)
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    return Fraction(whole if n >= 0 else -whole, 10**places)


@settings(max_examples=25, deadline=None)
@given(st_.lists(st_.tuples(st_.integers(-10**12, 10**12), st_.integers(1, 10**6)), min_size=1, max_size=40))
def test_exact_rounding_matches_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select("n", "d", round_ratio("n", "d", 1).alias("r1"), round_ratio_long("n", "d").alias("r0")).collect()
    for r in got:
        assert r.r1 == float(_half_away(r.n, r.d, 1))
        assert r.r0 == int(_half_away(r.n, r.d, 0))


def test_rounding_ties_and_zero_denominator(spark):
    df = spark.createDataFrame([(5, 10), (-5, 10), (15, 100), (-15, 100), (1, 0), (None, 3)], "n bigint, d bigint")
    got = [(r.a, r.b) for r in df.select(round_ratio_long("n", "d").alias("a"), round_ratio("n", "d", 1).alias("b")).collect()]
    assert got == [(1, 0.5), (-1, -0.5), (0, 0.2), (0, -0.2), (None, None), (None, None)]
