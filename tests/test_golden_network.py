"""Reports on a hand-made 35-arrival network whose answers were worked out by
hand with exact fractions.

Six routes (r4 of type 1, the rest type 3; r6 has no trips), three stops, six
trips calling every ten minutes at s1, s2, s3, s1, s2, s3 on 2024-01-15.  The
delays sit on every class boundary, t4 runs past midnight and t6 has exactly
five rows, three of them delayed, so it fails both thresholds.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway.operators import reports, rollups
from headway.functions.measures import combine_by
from headway.sources.feed import ARRIVALS_SCHEMA
from tests.golden import golden_arrivals, golden_routes, golden_stops


@pytest.fixture(scope="module")
def arrivals(spark):
    return golden_arrivals(spark)


@pytest.fixture(scope="module")
def routes(spark):
    return golden_routes(spark)


@pytest.fixture(scope="module")
def stops(spark):
    return golden_stops(spark)


def test_row_count(arrivals):
    assert arrivals.count() == 35


def test_delay_summary(arrivals):
    row = reports.delay_summary(arrivals).collect()[0]
    assert tuple(row) == (35, 14, 715, 3600, -120)


def test_worst_routes_only_busy_route(arrivals, routes):
    rows = reports.worst_routes(arrivals, routes).collect()
    assert [tuple(r) for r in rows] == [("r1", "Route 1", 12, 5, 500, 8.3, 1801)]


def test_hourly_pattern_and_cumulative(arrivals):
    pattern = [tuple(r) for r in reports.hourly_delay_pattern(arrivals).collect()]
    assert pattern == [
        (dt.datetime(2024, 1, 15, 8), 15, 3, 20.0, 132, 15.0),
        (dt.datetime(2024, 1, 15, 9), 14, 5, 35.7, 446, 30.0),
        (dt.datetime(2024, 1, 15, 23), 3, 3, 100.0, 3000, 60.0),
        (dt.datetime(2024, 1, 16, 0), 3, 3, 100.0, 2600, 55.0),
    ]
    cumulative = [(r.total_delay_mins, r.cumulative_delay_mins) for r in reports.cumulative_delay(arrivals).collect()]
    assert cumulative == [(33, 33), (104, 137), (150, 287), (130, 417)]


def test_rank_in_type(arrivals, routes):
    rows = [(r.route_short_name, r.route_type, r.delay_rank_in_type) for r in reports.route_rank_in_type(arrivals, routes).collect()]
    assert rows == [("r4", 1, 1), ("r3", 3, 1), ("r1", 3, 2), ("r2", 3, 3)]


def test_stop_hotspots(arrivals, stops):
    rows = [
        (r.stop_name, r.total_arrivals, r.delayed_count, r.avg_delay_mins, r.delay_pct)
        for r in reports.stop_hotspots(arrivals, stops).collect()
    ]
    assert rows == [("Stop 2", 12, 5, 13.6, 41.7), ("Stop 1", 12, 5, 11.3, 41.7), ("Stop 3", 11, 4, 10.7, 36.4)]


def test_severity_quartiles(arrivals, routes):
    rows = [(r.route_short_name, r.avg_delay, r.severity_quartile) for r in reports.route_severity_quartiles(arrivals, routes).collect()]
    assert rows == [("r3", 2800, 1), ("r1", 500, 2), ("r4", 241, 3), ("r2", -71, 4)]
    labels = {r.severity_quartile: r.severity_label for r in reports.route_severity_quartiles(arrivals, routes).collect()}
    assert labels[1] == "Critical — worst 25%" and labels[4] == "Good — best 25%"


def test_delay_propagation(arrivals):
    rows = reports.trip_delay_propagation(arrivals).collect()
    assert {r.trip_id for r in rows} == {"t2", "t4"}
    assert len(rows) == 12
    t2 = [r.delay_change for r in rows if r.trip_id == "t2"]
    assert t2 == [None, 599, 1, 899, 1, -1801]


def test_system_summary(arrivals, routes):
    rows = {r.route_short_name: (r.performance_vs_system, r.system_avg_delay) for r in reports.system_summary(arrivals, routes).collect()}
    assert rows == {
        "r3": ("Above average delay", 715),
        "r1": ("Within normal range", 715),
        "r4": ("Within normal range", 715),
        "r2": ("Within normal range", 715),
    }


def test_system_summary_below_band(spark):
    # Made-up input: one punctual route and one route that is always 1000 s late.
    data = [(i, dt.datetime(2024, 1, 15, 8, i, tzinfo=dt.timezone.utc), None, 0, "a", "s", "quiet", i, None, False) for i in range(6)]
    data += [
        (100 + i, dt.datetime(2024, 1, 15, 9, i, tzinfo=dt.timezone.utc), None, 1000, "b", "s", "late", i, None, True)
        for i in range(30)
    ]
    facts = spark.createDataFrame(data, ARRIVALS_SCHEMA)
    dims = spark.createDataFrame(
        [("quiet", "A", "Q", "", 3), ("late", "A", "L", "", 3)],
        "route_id string, agency_id string, route_short_name string, route_long_name string, route_type int",
    )
    rows = {r.route_short_name: (r.performance_vs_system, r.system_avg_delay) for r in reports.system_summary(facts, dims).collect()}
    assert rows == {"Q": ("Below average delay", 833), "L": ("Within normal range", 833)}


def test_delay_classes(arrivals, spark):
    counts = {r.delay_class: r.arrivals for r in reports.delay_class_counts(arrivals).collect()}
    assert counts == {
        "Early": 8,
        "On time": 5,
        "Minor delay": 8,
        "Moderate delay": 5,
        "Significant delay": 3,
        "Severe delay": 6,
    }
    null_delay = spark.createDataFrame([(1, None)], "arrival_id bigint, delay_seconds int")
    assert reports.classify_delay(null_delay).collect()[0].delay_class == "Severe delay"


def test_route_health(arrivals, routes):
    got = {
        r.route_id: (r.total_arrivals, r.on_time_count, r.delayed_count, r.on_time_pct, r.avg_delay_mins, r.max_delay_mins, r.health_score, r.health_label)
        for r in reports.route_health_report(arrivals, routes).collect()
    }
    assert got == {
        "r1": (12, 5, 5, 41.7, 8.34, 30.02, 45.8, "Critical"),
        "r2": (6, 6, 0, 100.0, -1.18, -0.05, 105.9, "Healthy"),
        "r3": (6, 0, 6, 0.0, 46.67, 60.0, 0.0, "Critical"),
        "r4": (6, 0, 0, 0.0, 4.01, 4.05, 80.0, "Healthy"),
        "r5": (5, 2, 3, 40.0, 4.0, 6.67, 62.0, "Needs attention"),
    }
    assert reports.route_health_report(arrivals, routes, route_id="r6").count() == 0
    assert reports.route_health_report(arrivals, routes, route_id="nope").count() == 0


def test_worst_stops_at_hour(arrivals, stops):
    rows = [(r.stop_name, r.total_arrivals, r.avg_delay_mins, r.delay_pct) for r in reports.worst_stops_at_hour(arrivals, stops, 8).collect()]
    assert rows == [("Stop 3", 5, 3.69, 20.0), ("Stop 2", 5, 2.7, 20.0), ("Stop 1", 5, 0.2, 20.0)]
    assert reports.worst_stops_at_hour(arrivals, stops, None).count() == 0
    for bad in (-1, 24):
        with pytest.raises(ValueError):
            reports.worst_stops_at_hour(arrivals, stops, bad)


def test_every_hour_agrees_with_single_hour(arrivals, stops):
    every = reports.worst_stops_every_hour(arrivals, stops)
    for h in (8, 9):
        one = [tuple(r) for r in reports.worst_stops_at_hour(arrivals, stops, h, 10).collect()]
        many = [tuple(r)[2:] for r in every.where(F.col("hour") == h).collect()]
        assert many == one


def test_rollup_answers_equal_raw_answers(arrivals, routes, stops):
    route_h = rollups.route_performance_hourly(arrivals)
    stop_h = rollups.stop_performance_hourly(arrivals)
    system_h = rollups.system_performance_hourly(arrivals)
    assert rollups.worst_routes_from_rollup(route_h, routes).collect() == reports.worst_routes(arrivals, routes).collect()
    assert rollups.route_health_from_rollup(route_h, routes).orderBy("route_id").collect() == reports.route_health_report(
        arrivals, routes
    ).orderBy("route_id").collect()
    assert rollups.system_summary_from_rollup(route_h, routes).collect() == reports.system_summary(arrivals, routes).collect()
    assert rollups.stop_hotspots_from_rollup(stop_h, stops).collect() == reports.stop_hotspots(arrivals, stops).collect()
    assert rollups.worst_stops_at_hour_from_rollup(stop_h, stops, 8).collect() == reports.worst_stops_at_hour(arrivals, stops, 8).collect()
    assert rollups.delay_summary_from_rollup(system_h).collect() == reports.delay_summary(arrivals).collect()
    per_hour = combine_by(route_h, ["hour_bucket"]).orderBy("hour_bucket").select("hour_bucket", "arrivals", "delay_sum").collect()
    assert per_hour == system_h.orderBy("hour_bucket").select("hour_bucket", "arrivals", "delay_sum").collect()
