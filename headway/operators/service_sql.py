"""The reports on lost time, waits, service days and weeks, and the measured load, restated in plain SQL (DuckDB
dialect) over the raw tables, to cross-check the Spark jobs."""

from __future__ import annotations

from headway.operators.reports_sql import rnd0_sql, rnd_sql
from headway.sources.dimensions_sql import CALENDAR_VALIDATED_CTE, LOADED_TRIPS_CTE, trim_sql
from headway.sources.stop_times_sql import RESOLVED_CTE, clock_sql

LOAD_OBSERVED_ARRIVALS_SQL = f"""WITH {RESOLVED_CTE},
reports AS (
    SELECT line_no, {trim_sql('trip_id')} AS trip_id, {trim_sql('stop_id')} AS stop_id,
           CASE WHEN regexp_full_match({trim_sql('stop_sequence')}, '[0-9]+')
                THEN coalesce(TRY_CAST({trim_sql('stop_sequence')} AS INTEGER), 0) ELSE 0 END AS stop_sequence,
           {clock_sql('observed_time')} AS reported
    FROM feed_observed_times
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL AND observed_time IS NOT NULL
),
first_reports AS (
    SELECT trip_id, stop_id, stop_sequence, arg_min(reported, line_no) AS reported
    FROM reports WHERE reported IS NOT NULL GROUP BY ALL
)
SELECT c.line_no, c.scheduled_time, f.reported AS actual_time,
       CAST(epoch(f.reported) - epoch(c.scheduled_time) AS INTEGER) AS delay_seconds,
       c.trip_id, c.stop_id, c.route_id, c.stop_sequence, c.departure_time,
       epoch(f.reported) - epoch(c.scheduled_time) > 300 AS is_delayed
FROM resolved c LEFT JOIN first_reports f USING (trip_id, stop_id, stop_sequence)"""

SEGMENT_TIME_LOST_SQL = f"""WITH calls AS (
    SELECT trip_id, epoch(scheduled_time)::BIGINT AS secs, stop_sequence,
           arg_min(stop_id, arrival_id) AS stop_id, arg_min(delay_seconds, arrival_id)::BIGINT AS delay
    FROM bus_arrivals
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL AND delay_seconds IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT stop_id AS from_stop_id, lead(stop_id) OVER w AS to_stop_id, stop_sequence, lead(stop_sequence) OVER w AS later,
           lead(secs) OVER w - secs AS scheduled, lead(delay) OVER w - delay AS lost
    FROM calls WINDOW w AS (PARTITION BY trip_id ORDER BY secs, stop_sequence)
)
SELECT from_stop_id, to_stop_id, count(*) AS runs, {rnd0_sql('sum(scheduled)', 'count(*)')} AS avg_scheduled_secs,
       {rnd0_sql('sum(lost)', 'count(*)')} AS avg_lost_secs
FROM runs WHERE later > stop_sequence GROUP BY ALL"""

PASSENGER_EXCESS_WAIT_SQL = f"""WITH times AS (
    SELECT route_id, stop_id, CAST(timezone('UTC', scheduled_time) AS DATE) AS day,
           epoch(scheduled_time)::BIGINT AS s, epoch(actual_time)::BIGINT AS a
    FROM bus_arrivals WHERE route_id IS NOT NULL AND stop_id IS NOT NULL AND actual_time IS NOT NULL
),
gaps AS (
    SELECT route_id, stop_id, s - lag(s) OVER (PARTITION BY route_id, stop_id, day ORDER BY s) AS s,
           a - lag(a) OVER (PARTITION BY route_id, stop_id, day ORDER BY a) AS a
    FROM times
),
waits AS (
    SELECT route_id, stop_id, {rnd0_sql('sum(s * s)', '2 * sum(s)')} AS scheduled_wait_secs,
           {rnd0_sql('sum(a * a)', '2 * sum(a)')} AS actual_wait_secs
    FROM gaps GROUP BY ALL HAVING sum(s) > 0 AND sum(a) > 0
)
SELECT *, actual_wait_secs - scheduled_wait_secs AS excess_wait_secs FROM waits"""

SERVICE_DAY_COVERAGE_SQL = f"""WITH {LOADED_TRIPS_CTE},
{CALENDAR_VALIDATED_CTE},
calendar AS (
    SELECT * FROM calendar_validated WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY line_no) = 1
),
ranges AS (
    SELECT *, CASE WHEN regexp_full_match(start_date, '[0-9]{{8}}') THEN TRY_STRPTIME(start_date, '%Y%m%d')::DATE END AS low,
           CASE WHEN regexp_full_match(end_date, '[0-9]{{8}}') THEN TRY_STRPTIME(end_date, '%Y%m%d')::DATE END AS high
    FROM calendar
),
scheduled AS (
    SELECT service_id, day::DATE AS day
    FROM (SELECT *, unnest(generate_series(low::TIMESTAMP, high::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM ranges)
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)] = 1
),
firsts AS (SELECT trip_id, min(stop_sequence) AS first FROM bus_arrivals GROUP BY trip_id),
seen AS (
    SELECT DISTINCT t.service_id, CAST(timezone('UTC', b.scheduled_time) AS DATE) AS day
    FROM bus_arrivals b JOIN firsts f ON b.trip_id = f.trip_id AND b.stop_sequence = f.first
    JOIN loaded_trips t ON t.trip_id = b.trip_id
)
SELECT service_id, (SELECT count(*) FROM scheduled s WHERE s.service_id = x.service_id) AS scheduled_days,
       (SELECT count(*) FROM seen s WHERE s.service_id = x.service_id) AS arrival_days,
       (SELECT count(*) FROM seen s JOIN scheduled d USING (service_id, day) WHERE s.service_id = x.service_id) AS covered_days
FROM (SELECT service_id FROM calendar UNION SELECT service_id FROM loaded_trips) x"""

ROUTE_WEEKLY_TREND_SQL = f"""WITH weeks AS (
    SELECT route_id, CAST(date_trunc('week', timezone('UTC', scheduled_time)) AS DATE) AS week_start, count(*) AS arrivals,
           {rnd_sql('100 * count(*) FILTER (is_delayed)', 'count(*)', 1)} AS delayed_pct,
           {rnd0_sql('sum(delay_seconds)', 'count(delay_seconds)')} AS avg_delay_secs
    FROM bus_arrivals GROUP BY ALL
)
SELECT w.*, w.avg_delay_secs - b.avg_delay_secs AS change_secs
FROM weeks w LEFT JOIN weeks b ON b.route_id IS NOT DISTINCT FROM w.route_id AND b.week_start = w.week_start - 7"""
