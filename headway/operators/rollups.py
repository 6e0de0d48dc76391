"""Hourly rollups and the reports answered from them.

The three rollups hold the additive measures of
:mod:`headway.functions.measures` per UTC hour bucket: per route, per stop and
for the whole network.  They are built with one grouped aggregate each (partial
aggregation on every task, so a busy route or stop costs one row per task in the
shuffle) and are small next to the fact table: one row per key per hour.

Any coarser figure (a route over the whole period, a day, an hour of day) is an
exact re-aggregation of stored rows; the ``*_from_rollup`` functions below read
no arrival rows at all and return exactly what the fact-table reports return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.measures import MEASURES, combine_by, measures_by, sample_stddev
from headway.functions.rounding import round_ratio, round_ratio_long
from headway.operators import reports

ROUTE_ROLLUP = "route_performance_hourly"
STOP_ROLLUP = "stop_performance_hourly"
SYSTEM_ROLLUP = "system_performance_hourly"

# Rollup name -> (short name used in refresh reports, group key column or None).
ROLLUPS = {
    ROUTE_ROLLUP: ("route", "route_id"),
    STOP_ROLLUP: ("stop", "stop_id"),
    SYSTEM_ROLLUP: ("system", None),
}


def hourly_rollup(arrivals: DataFrame, key: str | None) -> DataFrame:
    """Measures per (hour_bucket[, key]) over arrival rows; a NULL key is its own group."""
    keys = [reports.hour_bucket(F.col("scheduled_time")).alias("hour_bucket")]
    if key is not None:
        keys.append(F.col(key))
    cols = ["hour_bucket", *([key] if key else []), *MEASURES]
    return measures_by(arrivals, keys, wide_squares=False).select(*cols)


def route_performance_hourly(arrivals: DataFrame) -> DataFrame:
    """Hourly measures per route."""
    return hourly_rollup(arrivals, "route_id")


def stop_performance_hourly(arrivals: DataFrame) -> DataFrame:
    """Hourly measures per stop."""
    return hourly_rollup(arrivals, "stop_id")


def system_performance_hourly(arrivals: DataFrame) -> DataFrame:
    """Hourly measures for the whole network."""
    return hourly_rollup(arrivals, None)


def stats_from_rollup(rollup: DataFrame, by: list[str | Column]) -> DataFrame:
    """Delay statistics per ``by`` (any rollup columns or expressions over them,
    such as the day of ``hour_bucket``) from stored rollup rows: the combined
    measures, the exact mean (whole seconds) and the sample standard deviation."""
    combined = combine_by(rollup, by)
    return combined.select(
        *[F.col(n) for n in combined.columns[: len(by)]],
        "delay_count",
        "arrivals",
        "delayed_count",
        "on_time_count",
        round_ratio_long("delay_sum", "delay_count").alias("avg_delay_secs"),
        sample_stddev().alias("stddev_delay_secs"),
        "delay_min",
        "delay_max",
    )


def route_stats_from_rollup(route_rollup: DataFrame) -> DataFrame:
    """Whole-period delay statistics per route from the hourly route rollup."""
    return stats_from_rollup(route_rollup, ["route_id"])


def stop_stats_from_rollup(stop_rollup: DataFrame) -> DataFrame:
    """Whole-period delay statistics per stop from the hourly stop rollup."""
    return stats_from_rollup(stop_rollup, ["stop_id"])


def _daily(rollup: DataFrame, keys: list[str]) -> DataFrame:
    combined = combine_by(rollup, [F.to_date("hour_bucket").alias("day"), *keys])
    return combined.select(
        "day",
        *keys,
        "arrivals",
        "delayed_count",
        "on_time_count",
        round_ratio_long("delay_sum", "delay_count").alias("avg_delay_secs"),
        "delay_min",
        "delay_max",
    ).orderBy("day", *keys)


def route_daily_performance(route_rollup: DataFrame) -> DataFrame:
    """Daily delay figures per route from the hourly route rollup."""
    return _daily(route_rollup, ["route_id"])


def system_daily_performance(system_rollup: DataFrame) -> DataFrame:
    """Daily delay figures for the network from the hourly system rollup."""
    return _daily(system_rollup, [])


def hourly_pattern_from_rollup(system_rollup: DataFrame) -> DataFrame:
    """The hourly delay pattern from the system rollup."""
    return reports.hourly_pattern_from_measures(system_rollup)


def cumulative_delay_from_rollup(system_rollup: DataFrame) -> DataFrame:
    """Hourly delay minutes and their running sum from the system rollup."""
    return reports.cumulative_delay_from_measures(system_rollup)


def delay_summary_from_rollup(system_rollup: DataFrame) -> DataFrame:
    """The one-row delay summary from the system rollup."""
    return reports.delay_summary_from_measures(combine_by(system_rollup, []))


def worst_routes_from_rollup(route_rollup: DataFrame, routes: DataFrame, min_arrivals: int = 10, limit: int = 20) -> DataFrame:
    """The worst-routes report from the route rollup."""
    return reports.worst_routes_from_measures(combine_by(route_rollup, ["route_id"]), routes, min_arrivals, limit)


def route_rank_in_type_from_rollup(route_rollup: DataFrame, routes: DataFrame, min_arrivals: int = 5, limit: int = 30) -> DataFrame:
    """The rank-in-type report from the route rollup."""
    return reports.route_rank_in_type_from_measures(combine_by(route_rollup, ["route_id"]), routes, min_arrivals, limit)


def route_severity_quartiles_from_rollup(route_rollup: DataFrame, routes: DataFrame, min_arrivals: int = 5) -> DataFrame:
    """The severity-quartile report from the route rollup."""
    return reports.route_severity_quartiles_from_measures(combine_by(route_rollup, ["route_id"]), routes, min_arrivals)


def route_health_from_rollup(route_rollup: DataFrame, routes: DataFrame) -> DataFrame:
    """Route health scores from the route rollup."""
    return reports.route_health_from_measures(combine_by(route_rollup, ["route_id"]), routes)


def system_summary_from_rollup(route_rollup: DataFrame, routes: DataFrame, min_arrivals: int = 5, limit: int = 25) -> DataFrame:
    """The route-against-system comparison from the route rollup.  Its totals
    over all routes (NULL route included) are the system rollup's totals, so
    the system band comes from the same rows."""
    return reports.system_summary_from_measures(combine_by(route_rollup, ["route_id"]), routes, min_arrivals, limit)


def stop_hotspots_from_rollup(stop_rollup: DataFrame, stops: DataFrame, min_arrivals: int = 5, limit: int = 20) -> DataFrame:
    """The stop-hotspots report from the stop rollup."""
    return reports.stop_hotspots_from_measures(combine_by(stop_rollup, ["stop_id"]), stops, min_arrivals, limit)


def worst_stops_at_hour_from_rollup(
    stop_rollup: DataFrame, stops: DataFrame, hour: int | None = 8, limit: int | None = 10, min_arrivals: int = 3
) -> DataFrame:
    """The worst stops at one hour of day from the stop rollup's buckets of that hour."""
    reports.check_hour(hour)
    if hour is None:
        rows = stop_rollup.where(F.lit(False))
    else:
        rows = stop_rollup.where(F.hour("hour_bucket") == F.lit(int(hour)))
    return reports.worst_stops_at_hour_from_measures(combine_by(rows, ["stop_id"]), stops, min_arrivals, limit)


def route_hour_of_day_profile(route_rollup: DataFrame, routes: DataFrame, min_arrivals: int = 5) -> DataFrame:
    """Each route's delay by hour of day, from the route rollup: arrivals,
    delayed count and share, mean delay, and the hour's rank within its route
    (1 = the route's worst hour by mean delay, ties share a rank).  Hours with
    no more than ``min_arrivals`` rows are left out.  The rank window sees at
    most 24 rows per route."""
    per_hour = combine_by(route_rollup, ["route_id", F.hour("hour_bucket").alias("hour")])
    busy = per_hour.where(F.col("arrivals") > min_arrivals).join(routes.select("route_id", "route_short_name"), "route_id")
    shaped = busy.select(
        "route_id",
        "route_short_name",
        "hour",
        "arrivals",
        "delayed_count",
        round_ratio("delayed_count * 100", "arrivals", 1).alias("delay_pct"),
        round_ratio_long("delay_sum", "delay_count").alias("avg_delay_secs"),
    )
    in_route = Window.partitionBy("route_id").orderBy(F.col("avg_delay_secs").desc_nulls_first())
    return shaped.withColumn("hour_rank", F.rank().over(in_route).cast("bigint")).orderBy("route_id", "hour")


def route_weekly_trend(route_rollup: DataFrame) -> DataFrame:
    """Each route's weeks (Monday to Sunday), with the change of its mean delay against the calendar week just before.

    ``change_secs`` is NULL where that week has no arrivals or either week no measured delay.
    """
    weeks = combine_by(route_rollup, ["route_id", F.to_date(F.date_trunc("week", "hour_bucket")).alias("week_start")])
    shaped = weeks.select(
        "route_id",
        "week_start",
        "arrivals",
        round_ratio("delayed_count * 100", "arrivals", 1).alias("delayed_pct"),
        round_ratio_long("delay_sum", "delay_count").alias("avg_delay_secs"),
    )
    before = F.lag(F.struct("week_start", "avg_delay_secs")).over(Window.partitionBy("route_id").orderBy("week_start"))
    is_next = F.date_add(before["week_start"], 7) == F.col("week_start")
    return shaped.withColumn("change_secs", F.when(is_next, F.col("avg_delay_secs") - before["avg_delay_secs"]))
