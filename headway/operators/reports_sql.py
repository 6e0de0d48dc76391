"""The reports and rollups restated in plain SQL (DuckDB dialect) directly over
the raw tables (``bus_arrivals`` and the feed tables), used to cross-check the
Spark operators.  Each ``*_SQL`` constant is one complete query; the rollup
variants of a report are checked against the same SQL because a report
answered from a rollup must equal the report over the fact table.

Rounding is spelled out with integer arithmetic so that it is exact and half
away from zero, the same rule the operators follow.
"""

from __future__ import annotations

from headway.sources.dimensions_sql import LOADED_TRIPS_CTE, ROUTES_CTE, STOPS_CTE


def rnd_sql(n: str, d: str, places: int) -> str:
    """SQL text: ``n / d`` rounded half away from zero to ``places`` decimals, as DOUBLE."""
    s = 10**places
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE "
        f"(sign({n}) * ((2 * abs(({n})::HUGEINT) * {s} + ({d})) // (2 * ({d}))))::DOUBLE / {s} END)"
    )


def rnd0_sql(n: str, d: str) -> str:
    """SQL text: ``n / d`` rounded half away from zero to an integer, as BIGINT."""
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE CAST(sign({n}) * ((2 * abs(({n})::HUGEINT) + ({d})) // (2 * ({d}))) AS BIGINT) END)"


HOUR_SQL = "date_trunc('hour', timezone('UTC', scheduled_time))"


def measures_sql(keys: str, source: str = "bus_arrivals", where: str = "", group_by: str | None = None) -> str:
    """SQL text: the additive measures per key (``keys`` may be empty)."""
    group = f"GROUP BY {group_by or keys}" if keys else ""
    select_keys = f"{keys}, " if keys else ""
    cond = f"WHERE {where}" if where else ""
    return f"""SELECT {select_keys}count(*) AS n, count(delay_seconds) AS m,
           count(*) FILTER (WHERE is_delayed) AS d,
           count(*) FILTER (WHERE delay_seconds <= 60) AS ot,
           sum(delay_seconds) AS s,
           sum(delay_seconds::HUGEINT * delay_seconds) AS q,
           min(delay_seconds) AS lo, max(delay_seconds) AS hi
    FROM {source} {cond} {group}"""


WORST_ROUTES_SQL = f"""WITH {ROUTES_CTE},
pr AS ({measures_sql('route_id')})
SELECT r.route_short_name, r.route_long_name, pr.n AS total_arrivals, pr.d AS delayed_arrivals,
       {rnd0_sql('pr.s', 'pr.m')} AS avg_delay_seconds,
       {rnd_sql('pr.s', '60 * pr.m', 1)} AS avg_delay_minutes,
       pr.hi AS worst_delay_seconds
FROM pr JOIN routes r ON pr.route_id = r.route_id
WHERE pr.n > 10
ORDER BY avg_delay_seconds DESC NULLS FIRST, r.route_id ASC
LIMIT 20"""

HOURLY_DELAY_PATTERN_SQL = f"""WITH h AS ({measures_sql(HOUR_SQL + ' AS hour_bucket', group_by='1')})
SELECT hour_bucket, n AS total_arrivals, d AS delayed_count,
       {rnd_sql('100 * d', 'n', 1)} AS delay_pct,
       {rnd0_sql('s', 'm')} AS avg_delay_secs,
       {rnd_sql('hi', '60', 1)} AS max_delay_mins
FROM h ORDER BY hour_bucket"""

ROUTE_RANK_IN_TYPE_SQL = f"""WITH {ROUTES_CTE},
pr AS ({measures_sql('route_id')}),
j AS (
    SELECT r.route_id, r.route_short_name, r.route_type, pr.n AS total_arrivals,
           {rnd_sql('pr.s', '60 * pr.m', 1)} AS avg_delay_mins,
           {rnd0_sql('pr.s', 'pr.m')} AS mean0
    FROM pr JOIN routes r ON pr.route_id = r.route_id WHERE pr.n > 5
)
SELECT route_short_name, route_type, total_arrivals, avg_delay_mins,
       rank() OVER (PARTITION BY route_type ORDER BY mean0 DESC NULLS FIRST) AS delay_rank_in_type
FROM j
ORDER BY route_type, delay_rank_in_type, route_id
LIMIT 30"""

STOP_HOTSPOTS_SQL = f"""WITH {STOPS_CTE},
ps AS ({measures_sql('stop_id')})
SELECT st.stop_name, st.stop_lat, st.stop_lon, ps.n AS total_arrivals, ps.d AS delayed_count,
       {rnd_sql('ps.s', '60 * ps.m', 1)} AS avg_delay_mins,
       {rnd_sql('100 * ps.d', 'ps.n', 1)} AS delay_pct
FROM ps JOIN stops st ON ps.stop_id = st.stop_id
WHERE ps.n > 5
ORDER BY avg_delay_mins DESC NULLS FIRST, st.stop_id ASC
LIMIT 20"""

CUMULATIVE_DELAY_SQL = f"""WITH h AS (
    SELECT {HOUR_SQL} AS hour_bucket, count(*) AS arrivals, sum(delay_seconds) AS s
    FROM bus_arrivals GROUP BY 1
), t AS (
    SELECT hour_bucket, arrivals, {rnd0_sql('s', '60')} AS total_delay_mins FROM h
)
SELECT hour_bucket, arrivals, total_delay_mins,
       CAST(sum(total_delay_mins) OVER (ORDER BY hour_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS cumulative_delay_mins
FROM t ORDER BY hour_bucket"""

ROUTE_SEVERITY_QUARTILES_SQL = f"""WITH {ROUTES_CTE},
pr AS ({measures_sql('route_id')}),
j AS (
    SELECT r.route_id, r.route_short_name, {rnd0_sql('pr.s', 'pr.m')} AS avg_delay, pr.n AS total_arrivals
    FROM pr JOIN routes r ON pr.route_id = r.route_id WHERE pr.n > 5
), t AS (
    SELECT *, ntile(4) OVER (ORDER BY avg_delay DESC NULLS FIRST, route_id ASC) AS severity_quartile FROM j
)
SELECT route_short_name, avg_delay, total_arrivals, severity_quartile,
       CASE severity_quartile WHEN 1 THEN 'Critical — worst 25%' WHEN 2 THEN 'High — above average'
            WHEN 3 THEN 'Moderate — below average' WHEN 4 THEN 'Good — best 25%' END AS severity_label
FROM t ORDER BY severity_quartile, avg_delay DESC NULLS FIRST, route_id"""

TRIP_DELAY_PROPAGATION_SQL = """WITH q AS (
    SELECT trip_id FROM bus_arrivals WHERE trip_id IS NOT NULL
    GROUP BY trip_id HAVING count(*) FILTER (WHERE is_delayed) > 3
    ORDER BY trip_id LIMIT 5
)
SELECT trip_id, stop_sequence, stop_id, delay_seconds,
       lag(delay_seconds) OVER w AS prev_stop_delay,
       delay_seconds - lag(delay_seconds) OVER w AS delay_change
FROM bus_arrivals WHERE trip_id IN (SELECT trip_id FROM q)
WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence ASC NULLS LAST, arrival_id)
ORDER BY trip_id, stop_sequence ASC NULLS LAST, arrival_id"""

TRIP_DELAY_PROPAGATION_ALL_SQL = """WITH q AS (
    SELECT trip_id FROM bus_arrivals WHERE trip_id IS NOT NULL
    GROUP BY trip_id HAVING count(*) FILTER (WHERE is_delayed) > 3
)
SELECT arrival_id, trip_id, stop_sequence, stop_id, delay_seconds,
       lag(delay_seconds) OVER w AS prev_stop_delay,
       delay_seconds - lag(delay_seconds) OVER w AS delay_change
FROM bus_arrivals WHERE trip_id IN (SELECT trip_id FROM q)
WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence ASC NULLS LAST, arrival_id)
ORDER BY arrival_id"""

SYSTEM_SUMMARY_SQL = f"""WITH {ROUTES_CTE},
sys AS (
    SELECT {rnd0_sql('sum(delay_seconds)', 'count(delay_seconds)')} AS m,
           CAST(round(stddev_samp(delay_seconds), 0) AS BIGINT) AS sd
    FROM bus_arrivals
),
pr AS ({measures_sql('route_id')}),
j AS (
    SELECT r.route_id, r.route_short_name, pr.n AS arrivals, pr.d AS delayed,
           {rnd_sql('100 * pr.d', 'pr.n', 1)} AS delay_pct,
           {rnd0_sql('pr.s', 'pr.m')} AS avg_delay
    FROM pr JOIN routes r ON pr.route_id = r.route_id WHERE pr.n > 5
)
SELECT route_short_name, arrivals, delayed, delay_pct, avg_delay,
       CASE WHEN avg_delay > sys.m + sys.sd THEN 'Above average delay'
            WHEN avg_delay < sys.m - sys.sd THEN 'Below average delay'
            ELSE 'Within normal range' END AS performance_vs_system,
       sys.m AS system_avg_delay
FROM j, sys
ORDER BY avg_delay DESC NULLS FIRST, route_id ASC
LIMIT 25"""

DELAY_SUMMARY_SQL = f"""SELECT count(*) AS total_arrivals,
       count(*) FILTER (WHERE is_delayed) AS delayed,
       {rnd0_sql('sum(delay_seconds)', 'count(delay_seconds)')} AS avg_delay_secs,
       max(delay_seconds) AS max_delay_secs,
       min(delay_seconds) AS min_delay_secs
FROM bus_arrivals"""

_CLASS_SQL = """CASE WHEN delay_seconds < 0 THEN 'Early'
            WHEN delay_seconds <= 60 THEN 'On time'
            WHEN delay_seconds <= 300 THEN 'Minor delay'
            WHEN delay_seconds <= 900 THEN 'Moderate delay'
            WHEN delay_seconds <= 1800 THEN 'Significant delay'
            ELSE 'Severe delay' END"""

CLASSIFY_DELAY_SQL = f"""SELECT arrival_id, delay_seconds, {_CLASS_SQL} AS delay_class
FROM bus_arrivals ORDER BY arrival_id"""

DELAY_CLASS_COUNTS_SQL = f"""SELECT {_CLASS_SQL} AS delay_class, count(*) AS arrivals
FROM bus_arrivals GROUP BY 1 ORDER BY 1"""


def _health_select(prefix: str) -> str:
    n, m, d, s = f"{prefix}.n", f"{prefix}.m", f"{prefix}.d", f"{prefix}.s"
    num = f"(1200::HUGEINT * {n} * {m} - {s}::HUGEINT * {n} - 360::HUGEINT * {d} * {m})"
    den = f"(12::HUGEINT * {n} * {m})"
    return f"""{n} AS total_arrivals, {prefix}.ot AS on_time_count, {d} AS delayed_count,
       {rnd_sql(f'100 * {prefix}.ot', n, 1)} AS on_time_pct,
       {rnd_sql(s, f'60 * {m}', 2)} AS avg_delay_mins,
       {rnd_sql(f'{prefix}.hi', '60', 2)} AS max_delay_mins,
       greatest({rnd_sql(num, den, 1)}, 0.0) AS health_score"""


_HEALTH_LABEL = """CASE WHEN health_score >= 80 THEN 'Healthy'
            WHEN health_score >= 60 THEN 'Needs attention'
            ELSE 'Critical' END"""

ROUTE_HEALTH_REPORT_SQL = f"""WITH {ROUTES_CTE},
pr AS ({measures_sql('route_id')}),
h AS (
    SELECT r.route_id, r.route_short_name, {_health_select('pr')}
    FROM pr JOIN routes r ON pr.route_id = r.route_id WHERE pr.n > 0
)
SELECT *, {_HEALTH_LABEL} AS health_label FROM h ORDER BY route_id"""

ROUTE_HEALTH_SINGLE_SQL = f"""WITH {ROUTES_CTE},
p AS (
    SELECT route_id FROM bus_arrivals WHERE route_id IS NOT NULL
    GROUP BY route_id ORDER BY count(*) DESC, route_id ASC LIMIT 1
),
pr AS ({measures_sql('route_id', where='route_id IN (SELECT route_id FROM p)')}),
h AS (
    SELECT r.route_short_name, {_health_select('pr')}
    FROM pr JOIN routes r ON pr.route_id = r.route_id WHERE pr.n > 0
)
SELECT *, {_HEALTH_LABEL} AS health_label FROM h"""


def _worst_stops_sql(hour_filter: str, limit: int) -> str:
    return f"""WITH {STOPS_CTE},
ps AS ({measures_sql('stop_id', where=hour_filter)})
SELECT st.stop_name, st.stop_lat, st.stop_lon, ps.n AS total_arrivals, ps.d AS delayed_count,
       {rnd_sql('ps.s', '60 * ps.m', 2)} AS avg_delay_mins,
       {rnd_sql('100 * ps.d', 'ps.n', 1)} AS delay_pct
FROM ps JOIN stops st ON ps.stop_id = st.stop_id
WHERE ps.n > 3
ORDER BY avg_delay_mins DESC NULLS FIRST, st.stop_id ASC
LIMIT {limit}"""


WORST_STOPS_AT_HOUR_SQL = _worst_stops_sql("hour(timezone('UTC', scheduled_time)) = 8", 15)

WORST_STOPS_EVERY_HOUR_SQL = f"""WITH {STOPS_CTE},
ps AS ({measures_sql("CAST(hour(timezone('UTC', scheduled_time)) AS INTEGER) AS hour, stop_id", group_by="1, 2")}),
j AS (
    SELECT ps.hour, ps.stop_id, st.stop_name, st.stop_lat, st.stop_lon, ps.n AS total_arrivals, ps.d AS delayed_count,
           {rnd_sql('ps.s', '60 * ps.m', 2)} AS avg_delay_mins,
           {rnd_sql('100 * ps.d', 'ps.n', 1)} AS delay_pct
    FROM ps JOIN stops st ON ps.stop_id = st.stop_id WHERE ps.n > 3
), r AS (
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY avg_delay_mins DESC NULLS FIRST, stop_id ASC) AS rk FROM j
)
SELECT hour, stop_id, stop_name, stop_lat, stop_lon, total_arrivals, delayed_count, avg_delay_mins, delay_pct
FROM r WHERE rk <= 10 ORDER BY hour, rk"""


def _rollup_sql(key: str | None) -> str:
    keys = f"{HOUR_SQL} AS hour_bucket" + (f", {key}" if key else "")
    group = "GROUP BY 1" + (", 2" if key else "")
    order = "ORDER BY 1" + (", 2" if key else "")
    return f"""SELECT {keys}, count(*) AS arrivals, count(delay_seconds) AS delay_count,
       count(*) FILTER (WHERE is_delayed) AS delayed_count,
       count(*) FILTER (WHERE delay_seconds <= 60) AS on_time_count,
       CAST(sum(delay_seconds) AS BIGINT) AS delay_sum,
       CAST(sum(delay_seconds::BIGINT * delay_seconds) AS BIGINT) AS delay_sumsq,
       min(delay_seconds) AS delay_min, max(delay_seconds) AS delay_max
FROM bus_arrivals {group} {order}"""


ROUTE_PERFORMANCE_HOURLY_SQL = _rollup_sql("route_id")
STOP_PERFORMANCE_HOURLY_SQL = _rollup_sql("stop_id")
SYSTEM_PERFORMANCE_HOURLY_SQL = _rollup_sql(None)


def _stats_sql(key: str) -> str:
    return f"""SELECT {key}, count(delay_seconds) AS delay_count, count(*) AS arrivals,
       count(*) FILTER (WHERE is_delayed) AS delayed_count,
       count(*) FILTER (WHERE delay_seconds <= 60) AS on_time_count,
       {rnd0_sql('sum(delay_seconds)', 'count(delay_seconds)')} AS avg_delay_secs,
       stddev_samp(delay_seconds) AS stddev_delay_secs,
       min(delay_seconds) AS delay_min, max(delay_seconds) AS delay_max
FROM bus_arrivals GROUP BY {key} ORDER BY {key}"""


ROUTE_STATS_FROM_ROLLUP_SQL = _stats_sql("route_id")
STOP_STATS_FROM_ROLLUP_SQL = _stats_sql("stop_id")


def _daily_sql(key: str | None) -> str:
    keys = "CAST(timezone('UTC', scheduled_time) AS DATE) AS day" + (f", {key}" if key else "")
    group = "GROUP BY 1" + (", 2" if key else "")
    return f"""SELECT {keys}, count(*) AS arrivals,
       count(*) FILTER (WHERE is_delayed) AS delayed_count,
       count(*) FILTER (WHERE delay_seconds <= 60) AS on_time_count,
       {rnd0_sql('sum(delay_seconds)', 'count(delay_seconds)')} AS avg_delay_secs,
       min(delay_seconds) AS delay_min, max(delay_seconds) AS delay_max
FROM bus_arrivals {group} ORDER BY {group.replace('GROUP BY ', '')}"""


ROUTE_DAILY_PERFORMANCE_SQL = _daily_sql("route_id")
SYSTEM_DAILY_PERFORMANCE_SQL = _daily_sql(None)

ORPHAN_ARRIVALS_SQL = f"""WITH {LOADED_TRIPS_CTE},
{STOPS_CTE},
flags AS (
    SELECT a.arrival_id,
           a.trip_id IS NOT NULL AND lt.trip_id IS NULL AS unknown_trip,
           a.stop_id IS NOT NULL AND a.stop_id NOT IN (SELECT stop_id FROM stops) AS unknown_stop,
           a.route_id IS NOT NULL AND a.route_id NOT IN (SELECT route_id FROM routes) AS unknown_route,
           coalesce(lt.trip_id IS NOT NULL AND lt.route_id <> a.route_id, false) AS route_mismatch
    FROM bus_arrivals a LEFT JOIN loaded_trips lt ON a.trip_id = lt.trip_id
)
SELECT * FROM flags WHERE unknown_trip OR unknown_stop OR unknown_route OR route_mismatch
ORDER BY arrival_id"""

CHECK_ARRIVAL_INVARIANTS_SQL = f"""WITH {LOADED_TRIPS_CTE}
SELECT arrival_id, 'actual_time' AS rule FROM bus_arrivals
WHERE (actual_time IS NULL) <> (delay_seconds IS NULL)
   OR actual_time <> scheduled_time + to_seconds(delay_seconds)
UNION ALL
SELECT arrival_id, 'is_delayed' FROM bus_arrivals
WHERE is_delayed IS DISTINCT FROM (delay_seconds > 300)
UNION ALL
SELECT a.arrival_id, 'route' FROM bus_arrivals a JOIN loaded_trips lt ON a.trip_id = lt.trip_id
WHERE a.route_id IS DISTINCT FROM lt.route_id
ORDER BY arrival_id, rule"""


def _recent_sql(key: str | None, n: int, where: str = "") -> str:
    part = f"PARTITION BY {key} " if key else ""
    cond = f"WHERE {where}" if where else ""
    return f"""SELECT * FROM (
    SELECT arrival_id, scheduled_time, actual_time, delay_seconds, trip_id, stop_id, route_id, stop_sequence,
           departure_time, is_delayed,
           CAST(row_number() OVER ({part}ORDER BY scheduled_time DESC, arrival_id DESC) AS INTEGER) AS recency
    FROM bus_arrivals {cond}
) WHERE recency <= {n} ORDER BY arrival_id"""


RECENT_ARRIVALS_BY_ROUTE_SQL = _recent_sql("route_id", 5)
RECENT_ARRIVALS_BY_STOP_SQL = _recent_sql("stop_id", 5)
RECENT_ARRIVALS_BY_TRIP_SQL = _recent_sql("trip_id", 5)
RECENT_DELAYED_ARRIVALS_SQL = _recent_sql(None, 1000, "is_delayed")

ARRIVALS_IN_TIME_RANGE_SQL = """SELECT * FROM bus_arrivals
WHERE scheduled_time >= TIMESTAMPTZ '2024-04-15 06:00:00+00' AND scheduled_time < TIMESTAMPTZ '2024-04-15 10:00:00+00'
ORDER BY arrival_id"""

ROUTE_HOUR_OF_DAY_PROFILE_SQL = f"""WITH {ROUTES_CTE},
ph AS ({measures_sql("route_id, CAST(hour(timezone('UTC', scheduled_time)) AS INTEGER) AS hour", group_by="1, 2")}),
j AS (
    SELECT ph.route_id, r.route_short_name, ph.hour, ph.n AS arrivals, ph.d AS delayed_count,
           {rnd_sql('100 * ph.d', 'ph.n', 1)} AS delay_pct,
           {rnd0_sql('ph.s', 'ph.m')} AS avg_delay_secs
    FROM ph JOIN routes r ON ph.route_id = r.route_id WHERE ph.n > 5
)
SELECT *, rank() OVER (PARTITION BY route_id ORDER BY avg_delay_secs DESC NULLS FIRST) AS hour_rank
FROM j ORDER BY route_id, hour"""

LATE_DEPARTURES_BY_STOP_SQL = f"""WITH {STOPS_CTE},
t AS (
    SELECT stop_id, epoch(actual_time) - epoch(departure_time) AS overrun
    FROM bus_arrivals WHERE departure_time IS NOT NULL AND actual_time IS NOT NULL
),
p AS (
    SELECT stop_id, count(*) AS calls, count(*) FILTER (WHERE overrun > 0) AS late_departures,
           sum(CASE WHEN overrun > 0 THEN CAST(overrun AS BIGINT) END) AS overrun_sum
    FROM t GROUP BY stop_id
)
SELECT p.stop_id, st.stop_name, p.calls, p.late_departures,
       {rnd_sql('100 * p.late_departures', 'p.calls', 1)} AS late_pct,
       {rnd0_sql('p.overrun_sum', 'p.late_departures')} AS avg_overrun_secs
FROM p JOIN stops st ON p.stop_id = st.stop_id
WHERE p.calls > 5
ORDER BY late_pct DESC NULLS FIRST, p.stop_id ASC
LIMIT 20"""
