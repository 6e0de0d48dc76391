"""Plan shape and skew paths: partial aggregation before shuffles, per-key
top-n limits before shuffles, no Python in the plans, chunked processing of a
very large trip, and results that do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

import pytest

from headway.operators import propagation, recent, reports
from headway.sources.feed import ARRIVALS_SCHEMA
from tests.golden import arrival_row, golden_arrivals, golden_routes, golden_stops


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_aggregate_before_the_shuffle_and_use_no_python(spark):
    arrivals, routes, stops = golden_arrivals(spark), golden_routes(spark), golden_stops(spark)
    frames = [
        reports.worst_routes(arrivals, routes),
        reports.stop_hotspots(arrivals, stops),
        reports.route_health_report(arrivals, routes),
        reports.hourly_delay_pattern(arrivals),
        reports.system_summary(arrivals, routes),
    ]
    for df in frames:
        plan = _plan(df)
        assert "partial_count" in plan
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert python_node not in plan


def test_newest_per_key_is_limited_before_the_shuffle(spark):
    df = recent.recent_arrivals(golden_arrivals(spark), "route_id", 2)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_results_do_not_depend_on_partitioning(spark):
    arrivals, routes = golden_arrivals(spark), golden_routes(spark)
    one = reports.worst_routes(arrivals.repartition(1), routes).collect()
    many = reports.worst_routes(arrivals.repartition(7, "stop_id"), routes).collect()
    assert one == many
    assert reports.route_rank_in_type(arrivals.repartition(5), routes).collect() == reports.route_rank_in_type(arrivals, routes).collect()


def test_a_huge_trip_is_processed_in_chunks_with_the_same_answer(spark, monkeypatch):
    # Made-up trip with 600 calls, repeated and missing sequence numbers and two
    # missing delays, next to a small ordinary trip.
    start = dt.datetime(2024, 1, 15, 6, 0)
    rows = []
    for i in range(600):
        seq = None if i % 97 == 0 else (i // 3)
        delay = None if i in (5, 300) else (i * 37) % 900 - 100
        rows.append(arrival_row(10_000 - i, start + dt.timedelta(seconds=i), delay, "big", "s1", "r1", seq))
    for i in range(6):
        rows.append(arrival_row(20_000 + i, start, 400, "small", "s2", "r2", i))
    facts = spark.createDataFrame(rows, ARRIVALS_SCHEMA)
    plain = reports.trip_delay_propagation_all(facts).orderBy("arrival_id").collect()
    monkeypatch.setattr(propagation, "HOT_TRIP_ROWS", 50)
    chunked_df = reports.trip_delay_propagation_all(facts)
    chunked = chunked_df.orderBy("arrival_id").collect()
    assert len(plain) == 606
    assert chunked == plain
    first = reports.trip_delay_propagation(facts).collect()
    assert [r.delay_change for r in first] == [r.delay_change for r in sorted(plain, key=lambda r: (r.trip_id, r.stop_sequence is None, r.stop_sequence or 0, r.arrival_id))]


@pytest.mark.parametrize("n", [1, 3])
def test_recent_delayed_is_a_bounded_top_n(spark, n):
    df = recent.recent_delayed_arrivals(golden_arrivals(spark), n)
    got = df.collect()
    assert [r.recency for r in got] == list(range(1, n + 1))
    assert "TakeOrderedAndProject" in _plan(df)
