"""Table-upkeep and refresh results restated in plain SQL (DuckDB dialect) over
``bus_arrivals``, to cross-check the storage and refresh jobs with their default
parameters."""

from __future__ import annotations

from headway.operators.reports_sql import HOUR_SQL

DAY_SQL = "CAST(timezone('UTC', scheduled_time) AS DATE)"

WRITE_ARRIVALS_PARTITIONED_SQL = f"""SELECT {DAY_SQL} AS scheduled_date, count(*) AS row_count
FROM bus_arrivals GROUP BY 1 ORDER BY 1"""

COMPACT_COLD_PARTITIONS_SQL = f"""SELECT {DAY_SQL} AS scheduled_date,
       {DAY_SQL} <= DATE '2024-05-12' AS rewritten,
       count(*) AS row_count
FROM bus_arrivals GROUP BY 1, 2 ORDER BY 1"""


def _window_rollups_sql(lo: str, hi: str) -> str:
    cond = f"{HOUR_SQL} >= TIMESTAMP '{lo}' AND {HOUR_SQL} < TIMESTAMP '{hi}'"
    measures = """count(*) AS arrivals, count(delay_seconds) AS delay_count,
       count(*) FILTER (WHERE is_delayed) AS delayed_count,
       count(*) FILTER (WHERE delay_seconds <= 60) AS on_time_count,
       CAST(sum(delay_seconds) AS BIGINT) AS delay_sum,
       CAST(sum(delay_seconds::BIGINT * delay_seconds) AS BIGINT) AS delay_sumsq,
       min(delay_seconds) AS delay_min, max(delay_seconds) AS delay_max"""
    return f"""SELECT 'route' AS rollup_name, {HOUR_SQL} AS hour_bucket, route_id AS group_key, {measures}
FROM bus_arrivals WHERE {cond} GROUP BY 2, 3
UNION ALL
SELECT 'stop', {HOUR_SQL}, stop_id, {measures}
FROM bus_arrivals WHERE {cond} GROUP BY 2, 3
UNION ALL
SELECT 'system', {HOUR_SQL}, CAST(NULL AS VARCHAR), {measures}
FROM bus_arrivals WHERE {cond} GROUP BY 2
ORDER BY 1, 2, 3"""


REFRESH_ALL_AGGREGATES_SQL = _window_rollups_sql("2024-04-01 01:00:00", "2024-04-08 09:00:00")
REFRESH_RECENT_AGGREGATES_SQL = _window_rollups_sql("2024-04-28 13:00:00", "2024-05-01 11:00:00")
