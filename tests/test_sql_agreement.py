"""Every job with a plain-SQL restatement returns the same rows as DuckDB
running that SQL over the same files, on the sf0.01 tables and on the small
copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from headway.operators import reported_sql as psql
from headway.operators import reports_sql as rsql
from headway.operators import service_sql as ssvc
from headway.plans import ingest, reports, rollups, storage, streams
from headway.plans import upkeep_sql as usql
from headway.sources import dimensions_sql as dsql
from headway.sources import stop_times_sql as ssql
from tests.compare import assert_same_rows, duckdb_over, rows

CASES = [
    (ingest.clean_routes, dsql.CLEAN_ROUTES_SQL),
    (ingest.clean_stops, dsql.CLEAN_STOPS_SQL),
    (ingest.clean_trips, dsql.CLEAN_TRIPS_SQL),
    (ingest.clean_calendar, dsql.CLEAN_CALENDAR_SQL),
    (ingest.orphan_trips, dsql.ORPHAN_TRIPS_SQL),
    (ingest.normalize_stop_times, ssql.NORMALIZE_STOP_TIMES_SQL),
    (ingest.resolve_stop_time_keys, ssql.RESOLVE_STOP_TIME_KEYS_SQL),
    (ingest.capped_stop_times, ssql.CAPPED_STOP_TIMES_SQL),
    (ingest.rejected_feed_rows, ssql.REJECTED_FEED_ROWS_SQL),
    (ingest.load_reference_feed, ssql.LOAD_REFERENCE_FEED_SQL),
    (ingest.orphan_arrivals, rsql.ORPHAN_ARRIVALS_SQL),
    (ingest.check_arrival_invariants, rsql.CHECK_ARRIVAL_INVARIANTS_SQL),
    (storage.write_arrivals_partitioned, usql.WRITE_ARRIVALS_PARTITIONED_SQL),
    (storage.compact_cold_partitions_job, usql.COMPACT_COLD_PARTITIONS_SQL),
    (storage.arrivals_in_time_range, rsql.ARRIVALS_IN_TIME_RANGE_SQL),
    (rollups.refresh_all_aggregates_job, usql.REFRESH_ALL_AGGREGATES_SQL),
    (rollups.refresh_recent_aggregates_job, usql.REFRESH_RECENT_AGGREGATES_SQL),
    (reports.delay_summary, rsql.DELAY_SUMMARY_SQL),
    (reports.worst_routes, rsql.WORST_ROUTES_SQL),
    (reports.hourly_delay_pattern, rsql.HOURLY_DELAY_PATTERN_SQL),
    (reports.route_rank_in_type, rsql.ROUTE_RANK_IN_TYPE_SQL),
    (reports.stop_hotspots, rsql.STOP_HOTSPOTS_SQL),
    (reports.cumulative_delay, rsql.CUMULATIVE_DELAY_SQL),
    (reports.route_severity_quartiles, rsql.ROUTE_SEVERITY_QUARTILES_SQL),
    (reports.trip_delay_propagation, rsql.TRIP_DELAY_PROPAGATION_SQL),
    (reports.trip_delay_propagation_all, rsql.TRIP_DELAY_PROPAGATION_ALL_SQL),
    (reports.system_summary, rsql.SYSTEM_SUMMARY_SQL),
    (reports.classify_delay, rsql.CLASSIFY_DELAY_SQL),
    (reports.delay_class_counts, rsql.DELAY_CLASS_COUNTS_SQL),
    (reports.route_health_report, rsql.ROUTE_HEALTH_REPORT_SQL),
    (reports.route_health_single, rsql.ROUTE_HEALTH_SINGLE_SQL),
    (reports.worst_stops_at_hour, rsql.WORST_STOPS_AT_HOUR_SQL),
    (reports.worst_stops_every_hour, rsql.WORST_STOPS_EVERY_HOUR_SQL),
    (reports.recent_arrivals_by_route, rsql.RECENT_ARRIVALS_BY_ROUTE_SQL),
    (reports.recent_arrivals_by_stop, rsql.RECENT_ARRIVALS_BY_STOP_SQL),
    (reports.recent_arrivals_by_trip, rsql.RECENT_ARRIVALS_BY_TRIP_SQL),
    (reports.recent_delayed_arrivals, rsql.RECENT_DELAYED_ARRIVALS_SQL),
    (rollups.route_performance_hourly, rsql.ROUTE_PERFORMANCE_HOURLY_SQL),
    (rollups.stop_performance_hourly, rsql.STOP_PERFORMANCE_HOURLY_SQL),
    (rollups.system_performance_hourly, rsql.SYSTEM_PERFORMANCE_HOURLY_SQL),
    (streams.stream_route_hourly, rsql.ROUTE_PERFORMANCE_HOURLY_SQL),
    (streams.stream_stop_hourly, rsql.STOP_PERFORMANCE_HOURLY_SQL),
    (streams.stream_system_hourly, rsql.SYSTEM_PERFORMANCE_HOURLY_SQL),
    (rollups.route_stats_from_rollup, rsql.ROUTE_STATS_FROM_ROLLUP_SQL),
    (rollups.stop_stats_from_rollup, rsql.STOP_STATS_FROM_ROLLUP_SQL),
    (rollups.hourly_pattern_from_rollup, rsql.HOURLY_DELAY_PATTERN_SQL),
    (rollups.worst_routes_from_rollup, rsql.WORST_ROUTES_SQL),
    (rollups.stop_hotspots_from_rollup, rsql.STOP_HOTSPOTS_SQL),
    (rollups.route_daily_performance, rsql.ROUTE_DAILY_PERFORMANCE_SQL),
    (rollups.system_daily_performance, rsql.SYSTEM_DAILY_PERFORMANCE_SQL),
    (rollups.route_health_from_rollup, rsql.ROUTE_HEALTH_REPORT_SQL),
    (rollups.system_summary_from_rollup, rsql.SYSTEM_SUMMARY_SQL),
    (rollups.worst_stops_at_hour_from_rollup, rsql.WORST_STOPS_AT_HOUR_SQL),
    (rollups.delay_summary_from_rollup, rsql.DELAY_SUMMARY_SQL),
    (rollups.cumulative_delay_from_rollup, rsql.CUMULATIVE_DELAY_SQL),
    (rollups.route_rank_in_type_from_rollup, rsql.ROUTE_RANK_IN_TYPE_SQL),
    (rollups.route_severity_quartiles_from_rollup, rsql.ROUTE_SEVERITY_QUARTILES_SQL),
    (rollups.route_hour_of_day_profile, rsql.ROUTE_HOUR_OF_DAY_PROFILE_SQL),
    (reports.late_departures_by_stop, rsql.LATE_DEPARTURES_BY_STOP_SQL),
    (ingest.load_observed_arrivals, ssvc.LOAD_OBSERVED_ARRIVALS_SQL),
    (reports.segment_time_lost, ssvc.SEGMENT_TIME_LOST_SQL),
    (reports.passenger_excess_wait, ssvc.PASSENGER_EXCESS_WAIT_SQL),
    (reports.service_day_coverage, ssvc.SERVICE_DAY_COVERAGE_SQL),
    (rollups.route_weekly_trend, ssvc.ROUTE_WEEKLY_TREND_SQL),
    (ingest.fill_unreported_calls, psql.FILL_UNREPORTED_CALLS_SQL),
    (reports.missed_connections, psql.MISSED_CONNECTIONS_SQL),
    (streams.stream_expected_arrivals, psql.STREAM_EXPECTED_ARRIVALS_SQL),
]

# Reports whose row order is part of the result.
ORDERED = {
    reports.worst_routes,
    reports.hourly_delay_pattern,
    reports.route_rank_in_type,
    reports.stop_hotspots,
    reports.cumulative_delay,
    reports.trip_delay_propagation,
    reports.system_summary,
    reports.worst_stops_at_hour,
    rollups.worst_routes_from_rollup,
    rollups.hourly_pattern_from_rollup,
    rollups.route_rank_in_type_from_rollup,
    rollups.stop_hotspots_from_rollup,
    rollups.cumulative_delay_from_rollup,
    rollups.system_summary_from_rollup,
    rollups.worst_stops_at_hour_from_rollup,
    rollups.route_hour_of_day_profile,
    reports.late_departures_by_stop,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    got_df = job(spark, folder)
    got = rows(got_df.toPandas())
    want_df = duckdb_over(folder).execute(sql).fetchdf()
    assert list(want_df.columns) == got_df.columns
    assert_same_rows(got, rows(want_df), ordered=job in ORDERED)
