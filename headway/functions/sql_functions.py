"""The delay class, route health and hour-of-day reports as SQL functions.

Analysts who work in SQL can call::

    SELECT classify_delay(delay_seconds) FROM arrivals
    SELECT * FROM route_health_report()            -- every route
    SELECT * FROM route_health_report('MTC_108A')  -- one route
    SELECT * FROM worst_stops_at_hour(8)           -- ten worst stops at 08:00
    SELECT * FROM worst_stops_at_hour(8, 15)

``classify_delay`` is a SQL scalar function.  The two table functions read
temporary views built by the DataFrame operators (per-route measures joined to
routes, per hour-of-day and stop measures joined to stops), so SQL callers get
the same rows as the DataFrame reports.  Filters on the route id or the hour
are pushed through the view's aggregate by Catalyst, so asking for one route or
one hour only aggregates that route's or hour's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.delay import classify_delay_sql
from headway.functions.measures import measures_by
from headway.operators import reports

ROUTE_HEALTH_VIEW = "headway_route_health"
STOP_HOUR_VIEW = "headway_stop_hour"

_HEALTH_COLUMNS = (
    "route_id STRING, route_short_name STRING, total_arrivals BIGINT, on_time_count BIGINT, delayed_count BIGINT, "
    "on_time_pct DOUBLE, avg_delay_mins DOUBLE, max_delay_mins DOUBLE, health_score DOUBLE, health_label STRING"
)
_STOP_COLUMNS = (
    "stop_name STRING, stop_lat DECIMAL(10,6), stop_lon DECIMAL(10,6), total_arrivals BIGINT, delayed_count BIGINT, "
    "avg_delay_mins DOUBLE, delay_pct DOUBLE"
)


def register_sql_functions(spark: SparkSession, arrivals: DataFrame, routes: DataFrame, stops: DataFrame) -> None:
    """Register ``classify_delay``, ``route_health_report`` and
    ``worst_stops_at_hour`` as temporary SQL functions over these tables."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION classify_delay(delay_seconds INT) RETURNS STRING "
        f"RETURN {classify_delay_sql('delay_seconds')}"
    )
    reports.route_health_from_measures(measures_by(arrivals, ["route_id"]), routes).createOrReplaceTempView(
        ROUTE_HEALTH_VIEW
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION route_health_report(rid STRING DEFAULT NULL) "
        f"RETURNS TABLE ({_HEALTH_COLUMNS}) "
        f"RETURN SELECT * FROM {ROUTE_HEALTH_VIEW} WHERE rid IS NULL OR route_id = rid"
    )
    per_hour_stop = measures_by(arrivals, [F.hour("scheduled_time").alias("hour"), "stop_id"])
    reports.worst_stops_every_hour_from_measures(per_hour_stop, stops, limit=None).createOrReplaceTempView(
        STOP_HOUR_VIEW
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION worst_stops_at_hour(h INT, lim INT DEFAULT 10) "
        f"RETURNS TABLE ({_STOP_COLUMNS}) "
        "RETURN SELECT stop_name, stop_lat, stop_lon, total_arrivals, delayed_count, avg_delay_mins, delay_pct "
        f"FROM (SELECT *, row_number() OVER (ORDER BY avg_delay_mins DESC NULLS FIRST, stop_id) AS rk "
        f"      FROM {STOP_HOUR_VIEW} "
        "      WHERE CASE WHEN h IS NULL THEN false WHEN h BETWEEN 0 AND 23 THEN hour = h "
        "                 ELSE raise_error('hour must be between 0 and 23') END) "
        "WHERE lim IS NULL OR rk <= lim"
    )
