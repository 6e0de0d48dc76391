"""Report jobs over a data root: each reads the fact table and the dimensions it
needs and returns the report as a lazy DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import forecast, recent, reported, reports, service
from headway.plans import tables
from headway.plans.ingest import measured_calls

FORECAST_SINCE = dt.datetime(2024, 5, 13)


def worst_routes(spark: SparkSession, root: str) -> DataFrame:
    """The 20 worst routes by mean delay among routes with more than 10 arrivals."""
    return reports.worst_routes(tables.arrivals(spark, root), tables.routes(spark, root))


def hourly_delay_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Delay statistics per UTC hour bucket."""
    return reports.hourly_delay_pattern(tables.arrivals(spark, root))


def route_ranking_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Every busy route's rank by mean delay within its route type."""
    return reports.route_ranking_by_type(tables.arrivals(spark, root), tables.routes(spark, root))


def route_rank_in_type(spark: SparkSession, root: str) -> DataFrame:
    """Routes ranked by mean delay within their type; the first 30."""
    return reports.route_rank_in_type(tables.arrivals(spark, root), tables.routes(spark, root))


def stop_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The 20 worst stops by mean delay among stops with more than 5 arrivals."""
    return reports.stop_hotspots(tables.arrivals(spark, root), tables.stops(spark, root))


def cumulative_delay(spark: SparkSession, root: str) -> DataFrame:
    """Hourly delay minutes and their running sum."""
    return reports.cumulative_delay(tables.arrivals(spark, root))


def route_severity_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Four labelled severity tiles of routes with more than 5 arrivals."""
    return reports.route_severity_quartiles(tables.arrivals(spark, root), tables.routes(spark, root))


def trip_delay_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Delay changes along the five smallest trips with more than three delayed stops."""
    return reports.trip_delay_propagation(tables.arrivals(spark, root))


def trip_delay_propagation_all(spark: SparkSession, root: str) -> DataFrame:
    """Delay changes along every trip with more than three delayed stops."""
    return reports.trip_delay_propagation_all(tables.arrivals(spark, root))


def system_summary(spark: SparkSession, root: str) -> DataFrame:
    """Routes against the system mean +/- one standard deviation; the 25 worst."""
    return reports.system_summary(tables.arrivals(spark, root), tables.routes(spark, root))


def delay_summary(spark: SparkSession, root: str) -> DataFrame:
    """The one-row delay summary of the fact table."""
    return reports.delay_summary(tables.arrivals(spark, root))


def classify_delay(spark: SparkSession, root: str) -> DataFrame:
    """Every arrival with its delay class."""
    return reports.classify_delay(tables.arrivals(spark, root))


def delay_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per delay class."""
    return reports.delay_class_counts(tables.arrivals(spark, root))


def route_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Health score and label for every route with arrivals."""
    return reports.route_health_report(tables.arrivals(spark, root), tables.routes(spark, root))


def busiest_route(arrivals: DataFrame) -> str | None:
    """The route id with the most arrival rows (ties: the smallest id)."""
    top = (
        arrivals.where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("route_id").asc())
        .limit(1)
        .collect()
    )
    return top[0]["route_id"] if top else None


def route_health_single(spark: SparkSession, root: str, route_id: str | None = None) -> DataFrame:
    """Health report for one route (by default the busiest one), without its id column."""
    facts = tables.arrivals(spark, root)
    if route_id is None:
        route_id = busiest_route(facts)
    if route_id is None:
        facts = facts.where(F.lit(False))
        route_id = ""
    report = reports.route_health_report(facts, tables.routes(spark, root), route_id=route_id)
    return report.drop("route_id")


def worst_stops_at_hour(spark: SparkSession, root: str, hour: int | None = 8, limit: int | None = 15) -> DataFrame:
    """The worst stops at one hour of day over all dates (default 08:00, 15 stops)."""
    return reports.worst_stops_at_hour(tables.arrivals(spark, root), tables.stops(spark, root), hour, limit)


def worst_stops_every_hour(spark: SparkSession, root: str) -> DataFrame:
    """The ten worst stops for every hour of day."""
    return reports.worst_stops_every_hour(tables.arrivals(spark, root), tables.stops(spark, root))


def recent_arrivals_by_route(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The newest five arrivals of every route."""
    return recent.recent_arrivals(tables.arrivals(spark, root), "route_id", n)


def recent_arrivals_by_stop(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The newest five arrivals at every stop."""
    return recent.recent_arrivals(tables.arrivals(spark, root), "stop_id", n)


def recent_arrivals_by_trip(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The newest five arrivals of every trip."""
    return recent.recent_arrivals(tables.arrivals(spark, root), "trip_id", n)


def recent_delayed_arrivals(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The 1000 newest delayed arrivals of the network."""
    return recent.recent_delayed_arrivals(tables.arrivals(spark, root), n)


def late_departures_by_stop(spark: SparkSession, root: str) -> DataFrame:
    """The 20 stops where buses most often arrive after their scheduled departure."""
    return reports.late_departures_by_stop(tables.arrivals(spark, root), tables.stops(spark, root))


def segment_time_lost(spark: SparkSession, root: str) -> DataFrame:
    """Where buses lose or regain time between neighbouring stops."""
    return service.segment_time_lost(tables.arrivals(spark, root))


def passenger_excess_wait(spark: SparkSession, root: str) -> DataFrame:
    """How much longer passengers wait than the timetable promises, per route and stop."""
    return service.passenger_excess_wait(tables.arrivals(spark, root))


def service_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled days of each service against the days on which its trips set out."""
    return service.service_day_coverage(tables.calendar(spark, root), tables.loaded_trips(spark, root), tables.arrivals(spark, root))


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    """Where passengers who change buses missed the next one on the default service date."""
    return reported.missed_connections(measured_calls(spark, root))


def forecast_delays(spark: SparkSession, root: str, since: dt.datetime = FORECAST_SINCE) -> DataFrame:
    """The forecast delay of every arrival from 13 May 2024 on, learned from those before."""
    return forecast.forecast_delays(tables.arrivals(spark, root), since)
