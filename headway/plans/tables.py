"""The tables a job reads from a data root.

A data root holds the raw feed tables (``feed_routes``, ``feed_stops``,
``feed_trips``, ``feed_calendar``, ``feed_stop_times``) and the arrivals fact
table (``bus_arrivals``).  Typed dimensions are derived from the feed with the
cleaning rules, as lazy plans, so every job sees the same routes, stops and
trips that a feed load writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.sources import dimensions as dims
from headway.sources.feed import read_arrivals, read_feed_table


def arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals fact table."""
    return read_arrivals(spark, root)


def routes(spark: SparkSession, root: str) -> DataFrame:
    """Typed routes, cleaned from the routes feed."""
    return dims.clean_routes(read_feed_table(spark, root, "routes"))


def stops(spark: SparkSession, root: str) -> DataFrame:
    """Typed stops, cleaned from the stops feed."""
    return dims.clean_stops(read_feed_table(spark, root, "stops"))


def trips(spark: SparkSession, root: str) -> DataFrame:
    """Typed trips, cleaned from the trips feed (orphans included)."""
    return dims.clean_trips(read_feed_table(spark, root, "trips"))


def calendar(spark: SparkSession, root: str) -> DataFrame:
    """Typed service calendar, cleaned from the calendar feed."""
    return dims.clean_calendar(read_feed_table(spark, root, "calendar"))


def loaded_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips a feed load writes: clean trips whose route exists."""
    return dims.loaded_trips(trips(spark, root), routes(spark, root))
