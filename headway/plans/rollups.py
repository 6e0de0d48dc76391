"""Stored hourly rollups: building, window refresh and reports from the store.

Each rollup is a Parquet table partitioned by ``bucket_date`` (the UTC date of
its hour buckets).  A refresh over ``[start, end)`` aligns the window to whole
hours (start rounds up, end down), recomputes the buckets inside it from a
pruned scan of the fact table, carries over the stored buckets of the touched
days that fall outside the window, and rewrites only those days:

* the new content of the touched days is checkpointed first, because a table
  cannot be overwritten while it is being read;
* dynamic partition overwrite then replaces exactly the days present in it;
* a touched day left with no buckets at all is overwritten with an empty file,
  so its stale buckets disappear.

Buckets outside the window keep their stored values even when stale, and a
rerun over the same window writes the same rows.  The write is not atomic
across days: one writer per store is assumed.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.measures import MEASURES
from headway.operators import rollups as ops
from headway.plans import tables
from headway.plans.workspace import run_folder
from headway.sources.feed import table_path
from headway.sources.records import modified_at, path_exists

log = logging.getLogger(__name__)

BUCKET_DATE = "bucket_date"
REFRESH_ORDER = (ops.ROUTE_ROLLUP, ops.STOP_ROLLUP, ops.SYSTEM_ROLLUP)


def _parse(ts: str | dt.datetime | None) -> dt.datetime | None:
    if ts is None or isinstance(ts, dt.datetime):
        return ts
    return dt.datetime.fromisoformat(ts)


def align_window(start, end) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Round ``start`` up and ``end`` down to whole hours (None stays unbounded)."""
    lo, hi = _parse(start), _parse(end)
    if lo is not None:
        floor = lo.replace(minute=0, second=0, microsecond=0)
        lo = floor if floor == lo else floor + dt.timedelta(hours=1)
    if hi is not None:
        hi = hi.replace(minute=0, second=0, microsecond=0)
    return lo, hi


def _ts(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def _in_window(col: Column, lo: dt.datetime | None, hi: dt.datetime | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (col >= _ts(lo))
    if hi is not None:
        cond = cond & (col < _ts(hi))
    return cond


def _days_cond(col: Column, lo: dt.datetime | None, hi: dt.datetime | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (col >= F.lit(lo.date().isoformat()).cast("date"))
    if hi is not None:
        last = (hi - dt.timedelta(microseconds=1)).date()
        cond = cond & (col <= F.lit(last.isoformat()).cast("date"))
    return cond


def rollup_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


MEASURE_TYPES = (
    "arrivals BIGINT, delay_count BIGINT, delayed_count BIGINT, on_time_count BIGINT, "
    "delay_sum BIGINT, delay_sumsq BIGINT, delay_min INT, delay_max INT"
)


def rollup_schema(name: str) -> str:
    """The stored schema of a rollup table, partition column included."""
    _, key = ops.ROLLUPS[name]
    key_field = f"{key} STRING, " if key else ""
    return f"hour_bucket TIMESTAMP, {key_field}{MEASURE_TYPES}, {BUCKET_DATE} DATE"


def read_rollup(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """A stored rollup without its partition column, or None when absent.  The
    schema is known, so no job is spent inferring it from file footers."""
    _, key = ops.ROLLUPS[name]
    if not path_exists(spark, rollup_path(store, name)):
        return None
    df = spark.read.schema(rollup_schema(name)).parquet(rollup_path(store, name))
    cols = ["hour_bucket", *([key] if key else []), *MEASURES]
    return df.select(*cols)


def window_rollup(arrivals: DataFrame, name: str, lo, hi) -> DataFrame:
    """One rollup recomputed over the buckets in ``[lo, hi)``; a day-partitioned
    fact table is pruned to the days of the window."""
    _, key = ops.ROLLUPS[name]
    facts = arrivals
    if "scheduled_date" in arrivals.columns:
        facts = facts.where(_days_cond(F.col("scheduled_date"), lo, hi))
    facts = facts.where(_in_window(F.col("scheduled_time"), lo, hi))
    return ops.hourly_rollup(facts, key)


def write_by_day(rows: DataFrame, path: str, dynamic: bool = False) -> None:
    """Write rollup rows (with ``bucket_date``) partitioned by day.

    The rows are range-partitioned by day and hour first, so each write task
    holds a contiguous stretch of hours: a day gets one file (or a few, when it
    is large) instead of one file from every shuffle task that saw it.  With
    ``dynamic`` only the days present in ``rows`` are replaced."""
    writer = rows.repartitionByRange(F.col(BUCKET_DATE), F.col("hour_bucket")).write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.option("compression", "zstd").partitionBy(BUCKET_DATE).parquet(path)


def store_rollup(rollup: DataFrame, path: str) -> None:
    """Write a rollup partitioned by bucket day, replacing the table."""
    write_by_day(rollup.withColumn(BUCKET_DATE, F.to_date("hour_bucket")), path)


def refresh_rollup(spark: SparkSession, arrivals: DataFrame, store: str, name: str, lo, hi) -> None:
    """Recompute one rollup's buckets inside ``[lo, hi)`` (already aligned)."""
    path = rollup_path(store, name)
    fresh = window_rollup(arrivals, name, lo, hi).withColumn(BUCKET_DATE, F.to_date("hour_bucket"))
    # A store that is there but can't be read is an error, never a reason to start over.
    if not path_exists(spark, path):
        write_by_day(fresh, path)
        return
    stored = spark.read.parquet(path)
    touched = stored.where(_days_cond(F.col(BUCKET_DATE), lo, hi))
    kept = touched.where(~_in_window(F.col("hour_bucket"), lo, hi)).select(*fresh.columns)
    new = kept.unionByName(fresh).checkpoint(eager=True)
    before_days = {r[0] for r in touched.select(BUCKET_DATE).distinct().collect()}
    after_days = {r[0] for r in new.select(BUCKET_DATE).distinct().collect()}
    write_by_day(new, path, dynamic=True)
    empty = spark.createDataFrame([], new.drop(BUCKET_DATE).schema)
    for day in sorted(before_days - after_days):
        empty.write.mode("overwrite").parquet(f"{path}/{BUCKET_DATE}={day.isoformat()}")


@dataclass
class RefreshReport:
    """What a refresh did: the aligned window and seconds spent per rollup."""

    start: dt.datetime | None
    end: dt.datetime | None
    elapsed: dict[str, float] = field(default_factory=dict)


def refresh_all_aggregates(
    spark: SparkSession, arrivals: DataFrame, store: str, start=None, end=None
) -> RefreshReport:
    """Refresh the route, stop and system rollups under ``store``, in that order,
    over the hour buckets wholly inside ``[start, end)``."""
    lo, hi = align_window(start, end)
    report = RefreshReport(lo, hi)
    log.info("refreshing rollups over [%s, %s)", lo, hi)
    for name in REFRESH_ORDER:
        t0 = time.perf_counter()
        refresh_rollup(spark, arrivals, store, name, lo, hi)
        report.elapsed[name] = time.perf_counter() - t0
        log.info("refreshed %s in %.3f s", name, report.elapsed[name])
    _append_refresh_log(spark, store, report)
    return report


REFRESH_LOG = "refresh_log"


def _append_refresh_log(spark: SparkSession, store: str, report: RefreshReport) -> None:
    """One row per refreshed rollup in ``<store>/refresh_log``: the window, the
    seconds it took and when it ran, so refresh history can be queried."""
    ran_at = dt.datetime.now(dt.timezone.utc)
    rows = [
        (name, _utc(report.start), _utc(report.end), float(secs), ran_at)
        for name, secs in report.elapsed.items()
    ]
    schema = "rollup_name STRING, window_start TIMESTAMP, window_end TIMESTAMP, seconds DOUBLE, refreshed_at TIMESTAMP"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/{REFRESH_LOG}")


def _utc(value: dt.datetime | None) -> dt.datetime | None:
    return None if value is None else value.replace(tzinfo=dt.timezone.utc)


def refresh_history(spark: SparkSession, store: str) -> DataFrame:
    """Every logged refresh of the rollups under ``store``, newest first."""
    return spark.read.parquet(f"{store.rstrip('/')}/{REFRESH_LOG}").orderBy(F.col("refreshed_at").desc(), "rollup_name")


def refresh_recent_aggregates(
    spark: SparkSession,
    arrivals: DataFrame,
    store: str,
    now,
    lookback: dt.timedelta = dt.timedelta(days=3),
    end_offset: dt.timedelta = dt.timedelta(hours=1),
) -> RefreshReport:
    """The scheduled refresh: the window ``[now - lookback, now - end_offset)``."""
    now = _parse(now)
    return refresh_all_aggregates(spark, arrivals, store, now - lookback, now - end_offset)


def stored_window_rows(spark: SparkSession, store: str, lo=None, hi=None) -> DataFrame:
    """The stored rows of all three rollups inside ``[lo, hi)`` in one table:
    ``rollup_name``, ``hour_bucket``, ``group_key`` and the measures."""
    parts = []
    for name in REFRESH_ORDER:
        short, key = ops.ROLLUPS[name]
        df = read_rollup(spark, store, name)
        if df is None:
            continue
        group_key = F.col(key) if key else F.lit(None).cast("string")
        parts.append(
            df.where(_in_window(F.col("hour_bucket"), lo, hi)).select(
                F.lit(short).alias("rollup_name"), "hour_bucket", group_key.alias("group_key"), *MEASURES
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs over a data root

REFRESH_START = "2024-04-01 00:20:00"
REFRESH_END = "2024-04-08 09:40:00"
REFRESH_NOW = "2024-05-01 12:30:00"


def build_store(spark: SparkSession, root: str, names=REFRESH_ORDER) -> str:
    """Build and store the named rollups of ``root`` in a fresh folder; returns the folder."""
    store = run_folder(spark, "rollups")
    facts = tables.arrivals(spark, root)
    for name in names:
        _, key = ops.ROLLUPS[name]
        store_rollup(ops.hourly_rollup(facts, key), rollup_path(store, name))
    return store


STORE = "rollups"
# Where this process has stored a rollup of which table version.
_BUILT: dict[tuple, str] = {}


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored rollup of ``root``: the one kept under ``<root>/rollups`` if there is any, and then no arrival is read.

    Without one, the rollup is built once for all reports, and again only after the arrivals table has changed.
    """
    kept = f"{root.rstrip('/')}/{STORE}"
    if path_exists(spark, rollup_path(kept, name)):
        return read_rollup(spark, kept, name)
    facts = table_path(root, "bus_arrivals")
    version = (spark.sparkContext.applicationId, facts, modified_at(spark, facts), name)
    if version not in _BUILT:
        _BUILT[version] = build_store(spark, root, (name,))
    return read_rollup(spark, _BUILT[version], name)


def route_performance_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Store the hourly route rollup of ``root`` and return the stored rows."""
    return _stored(spark, root, ops.ROUTE_ROLLUP)


def stop_performance_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Store the hourly stop rollup of ``root`` and return the stored rows."""
    return _stored(spark, root, ops.STOP_ROLLUP)


def system_performance_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Store the hourly system rollup of ``root`` and return the stored rows."""
    return _stored(spark, root, ops.SYSTEM_ROLLUP)


def refresh_all_aggregates_job(spark: SparkSession, root: str, start=REFRESH_START, end=REFRESH_END) -> DataFrame:
    """Refresh an empty store over the default window; returns the stored rows."""
    store = run_folder(spark, "rollups")
    report = refresh_all_aggregates(spark, tables.arrivals(spark, root), store, start, end)
    return stored_window_rows(spark, store, report.start, report.end)


def refresh_recent_aggregates_job(spark: SparkSession, root: str, now=REFRESH_NOW) -> DataFrame:
    """The scheduled refresh of an empty store at ``now``; returns the stored rows."""
    store = run_folder(spark, "rollups")
    report = refresh_recent_aggregates(spark, tables.arrivals(spark, root), store, now)
    return stored_window_rows(spark, store, report.start, report.end)


def route_stats_from_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Whole-period statistics per route from the stored hourly route rollup."""
    return ops.route_stats_from_rollup(_stored(spark, root, ops.ROUTE_ROLLUP))


def stop_stats_from_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Whole-period statistics per stop from the stored hourly stop rollup."""
    return ops.stop_stats_from_rollup(_stored(spark, root, ops.STOP_ROLLUP))


def hourly_pattern_from_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The hourly delay pattern from the stored system rollup."""
    return ops.hourly_pattern_from_rollup(_stored(spark, root, ops.SYSTEM_ROLLUP))


def worst_routes_from_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The worst-routes report from the stored route rollup."""
    return ops.worst_routes_from_rollup(_stored(spark, root, ops.ROUTE_ROLLUP), tables.routes(spark, root))


def stop_hotspots_from_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The stop-hotspots report from the stored stop rollup."""
    return ops.stop_hotspots_from_rollup(_stored(spark, root, ops.STOP_ROLLUP), tables.stops(spark, root))


def route_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily figures per route from the stored route rollup."""
    return ops.route_daily_performance(_stored(spark, root, ops.ROUTE_ROLLUP))


def system_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily figures for the network from the stored system rollup."""
    return ops.system_daily_performance(_stored(spark, root, ops.SYSTEM_ROLLUP))


def route_health_from_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Route health scores from the stored route rollup."""
    return ops.route_health_from_rollup(_stored(spark, root, ops.ROUTE_ROLLUP), tables.routes(spark, root))


def system_summary_from_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Routes against the system band from the stored route rollup."""
    return ops.system_summary_from_rollup(_stored(spark, root, ops.ROUTE_ROLLUP), tables.routes(spark, root))


def worst_stops_at_hour_from_rollup(spark: SparkSession, root: str, hour: int | None = 8, limit: int | None = 15) -> DataFrame:
    """The worst stops at one hour of day from the stored stop rollup."""
    return ops.worst_stops_at_hour_from_rollup(_stored(spark, root, ops.STOP_ROLLUP), tables.stops(spark, root), hour, limit)


def delay_summary_from_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The one-row delay summary from the stored system rollup."""
    return ops.delay_summary_from_rollup(_stored(spark, root, ops.SYSTEM_ROLLUP))


def cumulative_delay_from_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly delay minutes and their running sum from the stored system rollup."""
    return ops.cumulative_delay_from_rollup(_stored(spark, root, ops.SYSTEM_ROLLUP))


def route_rank_in_type_from_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The rank-in-type report from the stored route rollup."""
    return ops.route_rank_in_type_from_rollup(_stored(spark, root, ops.ROUTE_ROLLUP), tables.routes(spark, root))


def route_severity_quartiles_from_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The severity quartiles from the stored route rollup."""
    return ops.route_severity_quartiles_from_rollup(_stored(spark, root, ops.ROUTE_ROLLUP), tables.routes(spark, root))


def route_hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each route's delay by hour of day, with its worst hours ranked first."""
    return ops.route_hour_of_day_profile(_stored(spark, root, ops.ROUTE_ROLLUP), tables.routes(spark, root))


def route_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Which routes became more or less punctual from week to week, from the stored route rollup."""
    return ops.route_weekly_trend(_stored(spark, root, ops.ROUTE_ROLLUP))
