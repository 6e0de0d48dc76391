"""The timetable parsing, resolution, quarantine and load-count rules restated
in plain SQL (DuckDB dialect) over the raw feed tables, to cross-check the
Spark jobs.  The service date is 2024-03-12 and the trial cap 500,000 calls."""

from __future__ import annotations

from headway.sources.dimensions_sql import (
    CALENDAR_VALIDATED_CTE,
    LOADED_TRIPS_CTE,
    STOPS_CTE,
    WS,
    trim_sql,
)

SERVICE_DAY_SQL = "TIMESTAMP '2024-03-12 00:00:00'"


def _part_sql(col: str, i: int) -> str:
    p = f"string_split({trim_sql(col)}, ':')[{i}]"
    return f"CASE WHEN regexp_full_match({p}, '{WS}*[+-]?[0-9]+{WS}*') THEN TRY_CAST({trim_sql(p)} AS INTEGER) END"


def clock_sql(col: str) -> str:
    """SQL text: the clock time on the service day, NULL when it does not parse."""
    h, m, s = (_part_sql(col, i) for i in (1, 2, 3))
    secs = f"(({h})::BIGINT * 3600 + ({m})::BIGINT * 60 + ({s})::BIGINT)"
    return f"CASE WHEN len(string_split({trim_sql(col)}, ':')) >= 3 THEN {SERVICE_DAY_SQL} + to_seconds({secs}) END"


PARSED_CTE = f"""
parsed AS (
    SELECT line_no,
           {trim_sql('trip_id')} AS trip_id,
           {trim_sql('stop_id')} AS stop_id,
           CASE WHEN regexp_full_match({trim_sql('stop_sequence')}, '[0-9]+')
                THEN coalesce(TRY_CAST({trim_sql('stop_sequence')} AS INTEGER), 0) ELSE 0 END AS stop_sequence,
           {clock_sql('arrival_time')} AS scheduled_time,
           {clock_sql('departure_time')} AS departure_time,
           (trip_id IS NULL OR arrival_time IS NULL OR departure_time IS NULL OR stop_id IS NULL
            OR stop_sequence IS NULL) AS missing
    FROM feed_stop_times
)"""

NORMALIZE_STOP_TIMES_SQL = f"""WITH {PARSED_CTE}
SELECT line_no, trip_id, stop_id, stop_sequence, scheduled_time, departure_time
FROM parsed WHERE NOT missing AND scheduled_time IS NOT NULL
ORDER BY line_no"""

RESOLVED_CTE = f"""{LOADED_TRIPS_CTE},
{STOPS_CTE},
{PARSED_CTE},
resolved AS (
    SELECT p.line_no, p.trip_id, p.stop_id, p.stop_sequence, p.scheduled_time, p.departure_time, lt.route_id
    FROM parsed p JOIN loaded_trips lt ON p.trip_id = lt.trip_id
    WHERE NOT p.missing AND p.scheduled_time IS NOT NULL AND p.stop_id IN (SELECT stop_id FROM stops)
)"""

RESOLVE_STOP_TIME_KEYS_SQL = f"""WITH {RESOLVED_CTE}
SELECT * FROM resolved ORDER BY line_no"""

CAPPED_STOP_TIMES_SQL = f"""WITH {RESOLVED_CTE}
SELECT * FROM resolved ORDER BY line_no LIMIT 500000"""

REJECTED_FEED_ROWS_SQL = f"""WITH {LOADED_TRIPS_CTE},
{STOPS_CTE},
{CALENDAR_VALIDATED_CTE},
{PARSED_CTE},
ranked_routes AS (SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY line_no) AS rn FROM routes_validated WHERE reason IS NULL),
ranked_stops AS (SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY line_no) AS rn FROM stops_validated WHERE reason IS NULL),
ranked_trips AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY line_no) AS rn FROM trips_validated WHERE reason IS NULL),
ranked_calendar AS (SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY line_no) AS rn FROM calendar_validated WHERE reason IS NULL)
SELECT 'routes' AS source, line_no, reason FROM routes_validated WHERE reason IS NOT NULL
UNION ALL SELECT 'routes', line_no, 'duplicate key' FROM ranked_routes WHERE rn > 1
UNION ALL SELECT 'stops', line_no, reason FROM stops_validated WHERE reason IS NOT NULL
UNION ALL SELECT 'stops', line_no, 'duplicate key' FROM ranked_stops WHERE rn > 1
UNION ALL SELECT 'trips', line_no, reason FROM trips_validated WHERE reason IS NOT NULL
UNION ALL SELECT 'trips', line_no, 'duplicate key' FROM ranked_trips WHERE rn > 1
UNION ALL SELECT 'trips', line_no, 'unknown route' FROM ranked_trips
          WHERE rn = 1 AND route_id NOT IN (SELECT route_id FROM routes)
UNION ALL SELECT 'calendar', line_no, reason FROM calendar_validated WHERE reason IS NOT NULL
UNION ALL SELECT 'calendar', line_no, 'duplicate key' FROM ranked_calendar WHERE rn > 1
UNION ALL SELECT 'stop_times', line_no,
       CASE WHEN missing THEN 'missing field'
            WHEN trip_id NOT IN (SELECT trip_id FROM loaded_trips) THEN 'unknown trip'
            WHEN stop_id NOT IN (SELECT stop_id FROM stops) THEN 'unknown stop'
            ELSE 'bad arrival time' END
       FROM parsed
       WHERE missing OR trip_id NOT IN (SELECT trip_id FROM loaded_trips)
          OR stop_id NOT IN (SELECT stop_id FROM stops) OR scheduled_time IS NULL
ORDER BY source, line_no"""


def _feed_counts_sql(feed: str, key: str, orphans: str) -> str:
    return f"""SELECT '{feed}' AS feed, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NULL) - count(DISTINCT {key}) FILTER (WHERE reason IS NULL) AS duplicates,
       count(*) FILTER (WHERE reason IS NOT NULL) AS skipped,
       {orphans} AS orphans,
       count(DISTINCT {key}) FILTER (WHERE reason IS NULL) - {orphans} AS written
FROM {feed}_validated"""


LOAD_REFERENCE_FEED_SQL = f"""WITH {LOADED_TRIPS_CTE},
{STOPS_CTE},
{CALENDAR_VALIDATED_CTE}
{_feed_counts_sql('routes', 'route_id', '0')}
UNION ALL {_feed_counts_sql('stops', 'stop_id', '0')}
UNION ALL {_feed_counts_sql('trips', 'trip_id', '(SELECT count(*) FROM trips WHERE route_id NOT IN (SELECT route_id FROM routes))')}
UNION ALL {_feed_counts_sql('calendar', 'service_id', '0')}
ORDER BY feed"""
