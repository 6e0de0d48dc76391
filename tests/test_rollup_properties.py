"""Property: on any arrivals table, including NULL delays, NULL keys and
negative delays, reports answered from the hourly rollups equal the reports
over the fact table."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from headway.operators import reports, rollups
from headway.sources.feed import ARRIVALS_SCHEMA
from tests.golden import arrival_row, golden_routes, golden_stops

ROUTES = ["r1", "r2", "r3", "r4", None]
STOPS = ["s1", "s2", "s3", None]

rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 71),  # hour offset from 2024-01-15 00:00
        st.integers(0, 3599),  # second within the hour
        st.one_of(st.none(), st.integers(-3600, 18000)),  # delay
        st.sampled_from(ROUTES),
        st.sampled_from(STOPS),
    ),
    min_size=1,
    max_size=60,
)


def _facts(spark, drawn):
    base = dt.datetime(2024, 1, 15)
    data = [
        arrival_row(i + 1, base + dt.timedelta(hours=h, seconds=s), d, f"t{i % 4}", stop, route, i)
        for i, (h, s, d, route, stop) in enumerate(drawn)
    ]
    return spark.createDataFrame(data, ARRIVALS_SCHEMA)


@settings(max_examples=5, deadline=None)
@given(rows_strategy)
def test_rollup_reports_equal_fact_reports(spark, drawn):
    facts = _facts(spark, drawn)
    routes, stops = golden_routes(spark), golden_stops(spark)
    route_h = rollups.route_performance_hourly(facts)
    stop_h = rollups.stop_performance_hourly(facts)
    system_h = rollups.system_performance_hourly(facts)
    pairs = [
        (rollups.worst_routes_from_rollup(route_h, routes, 1), reports.worst_routes(facts, routes, 1)),
        (rollups.route_rank_in_type_from_rollup(route_h, routes, 0), reports.route_rank_in_type(facts, routes, 0)),
        (rollups.system_summary_from_rollup(route_h, routes, 0), reports.system_summary(facts, routes, 0)),
        (rollups.stop_hotspots_from_rollup(stop_h, stops, 0), reports.stop_hotspots(facts, stops, 0)),
        (rollups.hourly_pattern_from_rollup(system_h), reports.hourly_delay_pattern(facts)),
        (rollups.cumulative_delay_from_rollup(system_h), reports.cumulative_delay(facts)),
        (rollups.delay_summary_from_rollup(system_h), reports.delay_summary(facts)),
    ]
    for from_rollup, direct in pairs:
        assert from_rollup.collect() == direct.collect()
    health_rollup = rollups.route_health_from_rollup(route_h, routes).orderBy("route_id").collect()
    assert health_rollup == reports.route_health_report(facts, routes).orderBy("route_id").collect()
