"""Filled delays, missed connections and expected arrivals restated in plain SQL (DuckDB dialect) over the raw
tables, to cross-check the Spark jobs."""

from __future__ import annotations

from headway.operators.reports_sql import rnd0_sql
from headway.operators.service_sql import LOAD_OBSERVED_ARRIVALS_SQL

FILL_UNREPORTED_CALLS_SQL = f"""WITH calls AS (SELECT *, epoch(scheduled_time)::BIGINT AS t FROM ({LOAD_OBSERVED_ARRIVALS_SQL})),
known AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY t, line_no) AS place FROM calls),
near AS (
    SELECT c.*, (SELECT max(k.place) FROM known k WHERE k.trip_id = c.trip_id AND k.place < c.place AND k.delay_seconds IS NOT NULL) AS before,
           (SELECT min(k.place) FROM known k WHERE k.trip_id = c.trip_id AND k.place > c.place AND k.delay_seconds IS NOT NULL) AS after
    FROM known c
),
filled AS (
    SELECT n.* EXCLUDE (delay_seconds),
           CASE WHEN n.delay_seconds IS NOT NULL THEN 'reported' WHEN before IS NOT NULL AND after IS NOT NULL THEN 'between'
                WHEN before IS NOT NULL OR after IS NOT NULL THEN 'one side' ELSE 'none' END AS basis,
           CAST(coalesce(n.delay_seconds, {rnd0_sql('b.delay_seconds * (a.t - n.t) + a.delay_seconds * (n.t - b.t)', 'a.t - b.t')},
                         b.delay_seconds, a.delay_seconds) AS INTEGER) AS delay_seconds
    FROM near n LEFT JOIN known b ON b.trip_id = n.trip_id AND b.place = n.before
    LEFT JOIN known a ON a.trip_id = n.trip_id AND a.place = n.after
)
SELECT line_no, trip_id, stop_id, route_id, scheduled_time, scheduled_time + to_seconds(delay_seconds) AS actual_time, delay_seconds, basis
FROM filled"""

MISSED_CONNECTIONS_SQL = f"""WITH calls AS (
    SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM ({LOAD_OBSERVED_ARRIVALS_SQL}) GROUP BY ALL
),
connections AS (
    SELECT a.stop_id, a.route_id AS from_route_id, b.route_id AS to_route_id, a.actual_time AS came, b.actual_time AS left_at
    FROM calls a JOIN calls b ON a.stop_id = b.stop_id AND a.route_id <> b.route_id
         AND b.scheduled_time BETWEEN a.scheduled_time AND a.scheduled_time + INTERVAL 15 MINUTE
    QUALIFY row_number() OVER (PARTITION BY a.line_no, b.route_id ORDER BY b.scheduled_time, b.line_no) = 1
)
SELECT stop_id, from_route_id, to_route_id, count(*) AS connections, count(*) FILTER (came > left_at) AS missed
FROM connections WHERE came IS NOT NULL AND left_at IS NOT NULL GROUP BY ALL"""

STREAM_EXPECTED_ARRIVALS_SQL = f"""WITH calls AS ({LOAD_OBSERVED_ARRIVALS_SQL}),
reached AS (
    SELECT trip_id, scheduled_time AS reached, delay_seconds FROM calls WHERE actual_time <= TIMESTAMPTZ '2024-03-12 18:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY scheduled_time DESC, stop_sequence DESC, line_no DESC) = 1
)
SELECT c.line_no, c.trip_id, c.route_id, c.stop_id, c.stop_sequence, c.scheduled_time,
       c.scheduled_time + to_seconds(r.delay_seconds) AS expected_time
FROM calls c JOIN reached r ON r.trip_id = c.trip_id AND c.scheduled_time > r.reached
WHERE c.scheduled_time + to_seconds(r.delay_seconds) >= TIMESTAMPTZ '2024-03-12 18:00:00+00'"""
