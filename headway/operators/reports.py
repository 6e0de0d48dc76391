"""Punctuality reports.

Every report is written in two halves.  The first reduces arrivals to additive
measures per key (route, stop, hour); the second joins the small per-key result
to a dimension table and formats, filters, ranks and limits it.  The second half
takes measures, so the same code answers a report from the fact table or from a
stored hourly rollup and both give identical rows.

Aggregating before the join is valid because dimension keys are unique, and it
means the fact table is only ever scanned, partially aggregated on each task and
shuffled as one row per key per task; the join sees one row per key on each
side, small enough for adaptive execution to broadcast by measured size.

Conventions shared by all reports:

* means are ``delay_sum / delay_count`` (NULL delays skipped), percentages are
  over all rows, and every published figure is rounded half away from zero
  exactly from integers (:mod:`headway.functions.rounding`);
* descending sorts put NULL first, ties break on the id ascending, so each
  ``limit`` is deterministic;
* thresholds (``min_arrivals``) are strict: a route needs *more than* that many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.delay import classify_delay as delay_class_of
from headway.functions.delay import health_label, health_score
from headway.functions.measures import measures_by, sample_stddev_sql
from headway.functions.rounding import round_ratio, round_ratio_long
from headway.operators import propagation

SEVERITY_LABELS = {
    1: "Critical — worst 25%",
    2: "High — above average",
    3: "Moderate — below average",
    4: "Good — best 25%",
}

ABOVE_SYSTEM = "Above average delay"
BELOW_SYSTEM = "Below average delay"
WITHIN_SYSTEM = "Within normal range"


def hour_bucket(ts: Column) -> Column:
    """The UTC hour a timestamp falls in (absolute time, not hour of day)."""
    return F.date_trunc("hour", ts)


def _mean0() -> Column:
    return round_ratio_long("delay_sum", "delay_count")


def _mean_minutes(places: int) -> Column:
    return round_ratio("delay_sum", "delay_count * 60", places)


def _pct(count_col: str, total_col: str = "arrivals") -> Column:
    return round_ratio(f"{count_col} * 100", total_col, 1)


# ---------------------------------------------------------------- per route


def worst_routes_from_measures(per_route: DataFrame, routes: DataFrame, min_arrivals: int = 10, limit: int = 20) -> DataFrame:
    """Routes with more than ``min_arrivals`` rows, the ``limit`` worst by mean delay."""
    joined = per_route.where(F.col("arrivals") > min_arrivals).join(routes, "route_id")
    shaped = joined.select(
        "route_id",
        "route_short_name",
        "route_long_name",
        F.col("arrivals").alias("total_arrivals"),
        F.col("delayed_count").alias("delayed_arrivals"),
        _mean0().alias("avg_delay_seconds"),
        _mean_minutes(1).alias("avg_delay_minutes"),
        F.col("delay_max").alias("worst_delay_seconds"),
    )
    top = shaped.orderBy(F.col("avg_delay_seconds").desc_nulls_first(), F.col("route_id").asc()).limit(limit)
    return top.drop("route_id")


def worst_routes(arrivals: DataFrame, routes: DataFrame, min_arrivals: int = 10, limit: int = 20) -> DataFrame:
    """The routes with the highest mean delay among busy routes."""
    return worst_routes_from_measures(measures_by(arrivals, ["route_id"]), routes, min_arrivals, limit)


def route_ranking_by_type_from_measures(per_route: DataFrame, routes: DataFrame, min_arrivals: int = 5) -> DataFrame:
    """Every busy route with its rank by mean delay (whole seconds) within its route type."""
    joined = per_route.where(F.col("arrivals") > min_arrivals).join(routes, "route_id")
    shaped = joined.select(
        "route_id",
        "route_short_name",
        "route_type",
        F.col("arrivals").alias("total_arrivals"),
        _mean_minutes(1).alias("avg_delay_mins"),
        _mean0().alias("_mean0"),
    )
    in_type = Window.partitionBy("route_type").orderBy(F.col("_mean0").desc_nulls_first())
    ranked = shaped.withColumn("delay_rank_in_type", F.rank().over(in_type).cast("bigint"))
    return ranked.drop("_mean0")


def route_ranking_by_type(arrivals: DataFrame, routes: DataFrame, min_arrivals: int = 5) -> DataFrame:
    """Rank of each busy route by mean delay within its route type: all types and all ranks."""
    return route_ranking_by_type_from_measures(measures_by(arrivals, ["route_id"]), routes, min_arrivals)


def route_rank_in_type_from_measures(per_route: DataFrame, routes: DataFrame, min_arrivals: int = 5, limit: int = 30) -> DataFrame:
    """The first ``limit`` rows of the ranking, by type and rank."""
    ranked = route_ranking_by_type_from_measures(per_route, routes, min_arrivals)
    top = ranked.orderBy(
        F.col("route_type").asc_nulls_last(), F.col("delay_rank_in_type").asc(), F.col("route_id").asc()
    ).limit(limit)
    return top.select("route_short_name", "route_type", "total_arrivals", "avg_delay_mins", "delay_rank_in_type")


def route_rank_in_type(arrivals: DataFrame, routes: DataFrame, min_arrivals: int = 5, limit: int = 30) -> DataFrame:
    """Rank of each busy route by mean delay within its route type; first ``limit`` by type and rank."""
    return route_rank_in_type_from_measures(measures_by(arrivals, ["route_id"]), routes, min_arrivals, limit)


def route_severity_quartiles_from_measures(per_route: DataFrame, routes: DataFrame, min_arrivals: int = 5) -> DataFrame:
    """Busy routes split into four labelled tiles by mean delay, worst first.

    The tiles are taken over one row per route, so the single-partition window
    this needs is bounded by the number of routes, not by the fact table.
    """
    joined = per_route.where(F.col("arrivals") > min_arrivals).join(routes, "route_id")
    shaped = joined.select(
        "route_id",
        "route_short_name",
        _mean0().alias("avg_delay"),
        F.col("arrivals").alias("total_arrivals"),
    )
    order = Window.orderBy(F.col("avg_delay").desc_nulls_first(), F.col("route_id").asc())
    tiled = shaped.withColumn("severity_quartile", F.ntile(4).over(order).cast("bigint"))
    label = F.when(F.col("severity_quartile") == 1, F.lit(SEVERITY_LABELS[1]))
    for q in (2, 3, 4):
        label = label.when(F.col("severity_quartile") == q, F.lit(SEVERITY_LABELS[q]))
    out = tiled.withColumn("severity_label", label)
    return out.orderBy("severity_quartile", F.col("avg_delay").desc_nulls_first(), "route_id").select(
        "route_short_name", "avg_delay", "total_arrivals", "severity_quartile", "severity_label"
    )


def route_severity_quartiles(arrivals: DataFrame, routes: DataFrame, min_arrivals: int = 5) -> DataFrame:
    """Four severity tiles of busy routes by mean delay."""
    return route_severity_quartiles_from_measures(measures_by(arrivals, ["route_id"]), routes, min_arrivals)


def system_summary_from_measures(per_route: DataFrame, routes: DataFrame, min_arrivals: int = 5, limit: int = 25) -> DataFrame:
    """Each busy route's mean delay against the system mean +/- one sample
    standard deviation (both rounded to whole seconds), the ``limit`` worst.

    ``per_route`` must hold every route key of the arrivals (NULL and unknown
    routes included): the system figures are the totals of its additive
    measures, taken by a window over all its rows before any route is filtered
    out or joined.  That window sees one row per route, so it stays small, and
    the report needs neither a second pass over the arrivals nor a join
    against a one-row table.
    """
    everything = Window.partitionBy()
    totals = per_route.select(
        "*",
        F.sum("delay_count").over(everything).alias("_n"),
        F.sum("delay_sum").over(everything).alias("_s"),
        F.sum("delay_sumsq").over(everything).alias("_q"),
    )
    band = totals.select(
        "*",
        round_ratio_long("_s", "_n").alias("system_avg_delay"),
        F.expr(f"CAST(round({sample_stddev_sql('_n', '_s', '_q')}, 0) AS BIGINT) AS _sd"),
    )
    joined = band.where(F.col("arrivals") > min_arrivals).join(routes, "route_id")
    shaped = joined.select(
        "route_id",
        "route_short_name",
        "arrivals",
        F.col("delayed_count").alias("delayed"),
        _pct("delayed_count").alias("delay_pct"),
        _mean0().alias("avg_delay"),
        "system_avg_delay",
        "_sd",
    )
    verdict = (
        F.when(F.col("avg_delay") > F.col("system_avg_delay") + F.col("_sd"), F.lit(ABOVE_SYSTEM))
        .when(F.col("avg_delay") < F.col("system_avg_delay") - F.col("_sd"), F.lit(BELOW_SYSTEM))
        .otherwise(F.lit(WITHIN_SYSTEM))
    )
    out = shaped.withColumn("performance_vs_system", verdict)
    top = out.orderBy(F.col("avg_delay").desc_nulls_first(), F.col("route_id").asc()).limit(limit)
    return top.select(
        "route_short_name", "arrivals", "delayed", "delay_pct", "avg_delay", "performance_vs_system", "system_avg_delay"
    )


def system_summary(arrivals: DataFrame, routes: DataFrame, min_arrivals: int = 5, limit: int = 25) -> DataFrame:
    """Route mean delays compared with the system-wide band."""
    return system_summary_from_measures(measures_by(arrivals, ["route_id"]), routes, min_arrivals, limit)


def route_health_from_measures(per_route: DataFrame, routes: DataFrame) -> DataFrame:
    """Health score and label per route with rows.

    The score is ``max(0, 100 - 5 * mean_minutes - 0.3 * delayed_pct)`` from
    unrounded inputs; the label reads the rounded score.
    """
    joined = per_route.where(F.col("arrivals") > 0).join(routes, "route_id")
    score = health_score()
    shaped = joined.select(
        "route_id",
        "route_short_name",
        F.col("arrivals").alias("total_arrivals"),
        "on_time_count",
        "delayed_count",
        _pct("on_time_count").alias("on_time_pct"),
        _mean_minutes(2).alias("avg_delay_mins"),
        round_ratio("delay_max", "60", 2).alias("max_delay_mins"),
        score.alias("health_score"),
    )
    return shaped.withColumn("health_label", health_label())


def route_health_report(arrivals: DataFrame, routes: DataFrame, route_id: str | None = None) -> DataFrame:
    """Health report for every route, or for one route when ``route_id`` is given.

    For a single route the filter is applied to the arrivals before the
    aggregate, so it reaches the scan; an unknown route or one without rows
    gives no rows.
    """
    if route_id is not None:
        arrivals = arrivals.where(F.col("route_id") == F.lit(route_id))
        routes = routes.where(F.col("route_id") == F.lit(route_id))
    return route_health_from_measures(measures_by(arrivals, ["route_id"]), routes)


# ---------------------------------------------------------------- per stop


def stop_hotspots_from_measures(per_stop: DataFrame, stops: DataFrame, min_arrivals: int = 5, limit: int = 20) -> DataFrame:
    """Busy stops with the highest mean delay, with coordinates."""
    joined = per_stop.where(F.col("arrivals") > min_arrivals).join(stops, "stop_id")
    shaped = joined.select(
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        F.col("arrivals").alias("total_arrivals"),
        "delayed_count",
        _mean_minutes(1).alias("avg_delay_mins"),
        _pct("delayed_count").alias("delay_pct"),
    )
    top = shaped.orderBy(F.col("avg_delay_mins").desc_nulls_first(), F.col("stop_id").asc()).limit(limit)
    return top.drop("stop_id")


def stop_hotspots(arrivals: DataFrame, stops: DataFrame, min_arrivals: int = 5, limit: int = 20) -> DataFrame:
    """The stops with the highest mean delay among busy stops."""
    return stop_hotspots_from_measures(measures_by(arrivals, ["stop_id"]), stops, min_arrivals, limit)


def check_hour(hour: int | None) -> None:
    if hour is not None and not 0 <= int(hour) <= 23:
        raise ValueError(f"hour must be between 0 and 23, got {hour}")


def _worst_stops_shape(per_stop: DataFrame, stops: DataFrame, min_arrivals: int) -> DataFrame:
    joined = per_stop.where(F.col("arrivals") > min_arrivals).join(stops, "stop_id")
    return joined.select(
        *[c for c in per_stop.columns if c == "hour"],
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        F.col("arrivals").alias("total_arrivals"),
        "delayed_count",
        _mean_minutes(2).alias("avg_delay_mins"),
        _pct("delayed_count").alias("delay_pct"),
    )


def worst_stops_at_hour_from_measures(
    per_stop: DataFrame, stops: DataFrame, min_arrivals: int = 3, limit: int | None = 10
) -> DataFrame:
    """Busy stops of one hour of day with the highest mean delay."""
    shaped = _worst_stops_shape(per_stop, stops, min_arrivals)
    ordered = shaped.orderBy(F.col("avg_delay_mins").desc_nulls_first(), F.col("stop_id").asc())
    if limit is not None:
        ordered = ordered.limit(int(limit))
    return ordered.drop("stop_id")


def worst_stops_at_hour(
    arrivals: DataFrame, stops: DataFrame, hour: int | None = 8, limit: int | None = 10, min_arrivals: int = 3
) -> DataFrame:
    """The worst-delayed stops at one UTC hour of day, over all dates.

    An hour outside 0..23 raises ``ValueError``; ``hour=None`` gives no rows and
    ``limit=None`` means no limit.
    """
    check_hour(hour)
    if hour is None:
        arrivals = arrivals.where(F.lit(False))
    else:
        arrivals = arrivals.where(F.hour("scheduled_time") == F.lit(int(hour)))
    return worst_stops_at_hour_from_measures(measures_by(arrivals, ["stop_id"]), stops, min_arrivals, limit)


def worst_stops_every_hour_from_measures(
    per_hour_stop: DataFrame, stops: DataFrame, min_arrivals: int = 3, limit: int | None = 10
) -> DataFrame:
    """For each hour of day, the ``limit`` worst busy stops (all if None).  ``per_hour_stop`` has
    an int ``hour`` column and measures per (hour, stop)."""
    shaped = _worst_stops_shape(per_hour_stop, stops, min_arrivals)
    order = Window.partitionBy("hour").orderBy(F.col("avg_delay_mins").desc_nulls_first(), F.col("stop_id").asc())
    ranked = shaped.withColumn("_rank", F.row_number().over(order))
    if limit is not None:
        ranked = ranked.where(F.col("_rank") <= limit)
    return ranked.orderBy("hour", "_rank").drop("_rank")


def worst_stops_every_hour(arrivals: DataFrame, stops: DataFrame, min_arrivals: int = 3, limit: int = 10) -> DataFrame:
    """The ``limit`` worst stops for each of the 24 hours of day, in one aggregate pass."""
    per_hour_stop = measures_by(arrivals, [F.hour("scheduled_time").alias("hour"), "stop_id"])
    return worst_stops_every_hour_from_measures(per_hour_stop, stops, min_arrivals, limit)


# ---------------------------------------------------------------- per hour and system


def hourly_pattern_from_measures(per_hour: DataFrame) -> DataFrame:
    """Delay statistics per absolute UTC hour, ascending."""
    return per_hour.select(
        "hour_bucket",
        F.col("arrivals").alias("total_arrivals"),
        "delayed_count",
        _pct("delayed_count").alias("delay_pct"),
        _mean0().alias("avg_delay_secs"),
        round_ratio("delay_max", "60", 1).alias("max_delay_mins"),
    ).orderBy("hour_bucket")


def hourly_delay_pattern(arrivals: DataFrame) -> DataFrame:
    """Delay statistics per one-hour bucket of scheduled time."""
    return hourly_pattern_from_measures(measures_by(arrivals, [hour_bucket(F.col("scheduled_time")).alias("hour_bucket")]))


def cumulative_delay_from_measures(per_hour: DataFrame) -> DataFrame:
    """Total delay minutes per hour and their running sum.

    The running sum is a window over one row per hour, so its single partition
    is bounded by the number of hours covered, not by the fact table.
    """
    totals = per_hour.select(
        "hour_bucket",
        "arrivals",
        round_ratio_long("delay_sum", "60").alias("total_delay_mins"),
    )
    running = Window.orderBy("hour_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.withColumn("cumulative_delay_mins", F.sum("total_delay_mins").over(running)).orderBy("hour_bucket")


def cumulative_delay(arrivals: DataFrame) -> DataFrame:
    """Hourly total delay minutes and the running total over time."""
    return cumulative_delay_from_measures(measures_by(arrivals, [hour_bucket(F.col("scheduled_time")).alias("hour_bucket")]))


def delay_summary_from_measures(total: DataFrame) -> DataFrame:
    """The one-row summary from one row of measures."""
    return total.select(
        F.coalesce(F.col("arrivals"), F.lit(0)).cast("bigint").alias("total_arrivals"),
        F.coalesce(F.col("delayed_count"), F.lit(0)).cast("bigint").alias("delayed"),
        _mean0().alias("avg_delay_secs"),
        F.col("delay_max").alias("max_delay_secs"),
        F.col("delay_min").alias("min_delay_secs"),
    )


def delay_summary(arrivals: DataFrame) -> DataFrame:
    """One row: arrivals, delayed, mean delay (whole seconds), largest and smallest delay."""
    return delay_summary_from_measures(measures_by(arrivals, []))


# ---------------------------------------------------------------- per arrival


def classify_delay(arrivals: DataFrame) -> DataFrame:
    """Every arrival with its delay severity class."""
    return arrivals.select("arrival_id", "delay_seconds", delay_class_of("delay_seconds").alias("delay_class"))


def delay_class_counts(arrivals: DataFrame) -> DataFrame:
    """Row count per delay severity class that occurs."""
    classes = arrivals.select(delay_class_of("delay_seconds").alias("delay_class"))
    return classes.groupBy("delay_class").agg(F.count(F.lit(1)).alias("arrivals")).orderBy("delay_class")


def trip_delay_propagation(arrivals: DataFrame, trips: int = 5, min_delayed: int = 3) -> DataFrame:
    """Stop-to-stop delay change for the ``trips`` smallest trip ids having more
    than ``min_delayed`` delayed rows, in trip and stop order."""
    out = propagation.propagation_first(arrivals, trips, min_delayed)
    return out.orderBy("trip_id", F.col("stop_sequence").asc_nulls_last(), "arrival_id").select(
        "trip_id", "stop_sequence", "stop_id", "delay_seconds", "prev_stop_delay", "delay_change"
    )


def trip_delay_propagation_all(arrivals: DataFrame, min_delayed: int = 3) -> DataFrame:
    """Stop-to-stop delay change for every trip with more than ``min_delayed``
    delayed rows; very large trips are processed in chunks (see
    :mod:`headway.operators.propagation`)."""
    return propagation.propagation_all(arrivals, min_delayed)


def late_departures_by_stop(arrivals: DataFrame, stops: DataFrame, min_calls: int = 5, limit: int = 20) -> DataFrame:
    """Stops where buses most often arrive after their scheduled departure.

    Over calls with both a scheduled departure and an actual time: ``calls``;
    ``late_departures``, calls whose actual arrival is after the scheduled
    departure (the bus cannot leave on time); ``late_pct`` (1 place); and
    ``avg_overrun_secs``, the mean of actual arrival minus scheduled departure
    over the late calls (whole seconds).  Stops with more than ``min_calls``
    such calls, the ``limit`` worst by ``late_pct`` (NULL first), ties by
    ``stop_id``.
    """
    timed = arrivals.where(F.col("departure_time").isNotNull() & F.col("actual_time").isNotNull()).select(
        "stop_id",
        F.expr("unix_seconds(actual_time) - unix_seconds(departure_time) AS _overrun"),
    )
    per_stop = timed.groupBy("stop_id").agg(
        F.expr("count(1) AS calls"),
        F.expr("count_if(_overrun > 0) AS late_departures"),
        F.expr("sum(CASE WHEN _overrun > 0 THEN _overrun END) AS _overrun_sum"),
    )
    joined = per_stop.where(F.col("calls") > min_calls).join(stops.select("stop_id", "stop_name"), "stop_id")
    shaped = joined.select(
        "stop_id",
        "stop_name",
        "calls",
        "late_departures",
        round_ratio("late_departures * 100", "calls", 1).alias("late_pct"),
        round_ratio_long("_overrun_sum", "late_departures").alias("avg_overrun_secs"),
    )
    return shaped.orderBy(F.col("late_pct").desc_nulls_first(), F.col("stop_id").asc()).limit(limit)
