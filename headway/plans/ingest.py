"""Feed loading jobs: raw feed tables in, typed tables and load reports out.

The load order is dimensions first (validated, de-duplicated, orphan trips held
back), then the timetable turned into arrival events for one service date.
Every table is written with Spark's overwrite mode, so a rerun replaces the
previous content with the same rows.  Counts are computed by aggregates over
the validated lines and the written tables; no rows pass through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.delay import synthetic_delay
from headway.functions.measures import DELAYED_SECONDS
from headway.functions.clock import service_day_start
from headway.operators import quality
from headway.operators.reported import fill_unreported
from headway.operators.reports import delay_summary
from headway.plans import tables
from headway.plans.storage import write_partitioned
from headway.plans.workspace import run_folder
from headway.sources import dimensions as dims
from headway.sources import stop_times as st
from headway.sources import observed
from headway.sources.feed import ARRIVAL_COLUMNS, ARRIVALS_SCHEMA, read_feed_table

SERVICE_DATE = "2024-03-12"
SEED = 7
TRIAL_CAP = 500_000

# Feed name -> (validator, key, typed columns).
_DIMENSIONS = {
    "routes": (dims.validate_routes, "route_id", dims.ROUTE_COLUMNS),
    "stops": (dims.validate_stops, "stop_id", dims.STOP_COLUMNS),
    "trips": (dims.validate_trips, "trip_id", dims.TRIP_COLUMNS),
    "calendar": (dims.validate_calendar, "service_id", dims.CALENDAR_COLUMNS),
}


def _scalar(df: DataFrame, expr: Column) -> Column:
    return df.agg(expr).scalar()


def load_reference(spark: SparkSession, feed_root: str, out: str) -> DataFrame:
    """Write the typed ``routes``, ``stops``, ``trips`` and ``calendar`` tables
    under ``out`` (replacing earlier content) and return line counts per feed:
    lines, accepted (valid, repeats included), duplicates, skipped (invalid),
    orphans (trips whose route did not load) and written."""
    validated = {name: v(read_feed_table(spark, feed_root, name)) for name, (v, _, _) in _DIMENSIONS.items()}
    typed = {
        name: dims.first_valid_per_key(validated[name], key, cols) for name, (_, key, cols) in _DIMENSIONS.items()
    }
    for name in ("routes", "stops", "calendar"):
        typed[name].write.mode("overwrite").parquet(f"{out}/{name}")
    # Trips whose route did not load are held back; the stored routes table is
    # read back for the check rather than cleaned a second time.
    stored_routes = spark.read.parquet(f"{out}/routes")
    dims.loaded_trips(typed["trips"], stored_routes).write.mode("overwrite").parquet(f"{out}/trips")
    rows = []
    for name, (_, key, _) in _DIMENSIONS.items():
        counts = validated[name].agg(
            F.expr("count(1) AS lines"),
            F.expr("count_if(reason IS NULL) AS accepted"),
            F.expr(f"count(DISTINCT CASE WHEN reason IS NULL THEN {key} END) AS winners"),
        )
        written_rows = _scalar(spark.read.parquet(f"{out}/{name}"), F.count(F.lit(1)))
        # Winners not written are the trips held back for an unknown route.
        orphans = (F.col("winners") - written_rows) if name == "trips" else F.lit(0)
        rows.append(
            counts.select(
                F.lit(name).alias("feed"),
                "lines",
                "accepted",
                (F.col("accepted") - F.col("winners")).alias("duplicates"),
                (F.col("lines") - F.col("accepted")).alias("skipped"),
                orphans.cast("bigint").alias("orphans"),
                written_rows.alias("written"),
            )
        )
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)
    return report


def load_reference_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load the four dimension feeds of ``root`` into a fresh table folder."""
    return load_reference(spark, root, run_folder(spark, "reference"))


def arrival_ids(line_no: Column, service_date: dt.date | str) -> Column:
    """Arrival ids: unique per (service date, feed line), increasing in load order.
    The service day's number in the high bits, the line number in the low 40."""
    day = service_day_start(service_date) // 86400
    return F.lit(day).cast("bigint") * F.lit(1 << 40) + line_no


def impute_delays(calls: DataFrame, seed: int = SEED) -> DataFrame:
    """``line_no`` and a synthetic ``delay_seconds`` for every call, repeatable for the seed."""
    return calls.select("line_no", synthetic_delay(seed, "line_no").alias("delay_seconds"))


def build_arrivals(
    calls: DataFrame, service_date: dt.date | str, seed: int = SEED, delay: Column | None = None, more: tuple[str, ...] = ()
) -> DataFrame:
    """Arrival rows from resolved calls: the given ``delay`` column (default: the
    synthetic draw), ``actual_time`` = scheduled + delay, ``is_delayed`` = delay
    above 300 seconds, and a unique ``arrival_id``.  Nothing is de-duplicated;
    the columns in ``more`` come along."""
    d = delay if delay is not None else synthetic_delay(seed, "line_no")
    with_delay = calls.withColumn("delay_seconds", d.cast("int"))
    out = with_delay.select(
        arrival_ids(F.col("line_no"), service_date).alias("arrival_id"),
        "scheduled_time",
        F.expr("timestamp_micros(unix_micros(scheduled_time) + delay_seconds * 1000000L) AS actual_time"),
        "delay_seconds",
        "trip_id",
        "stop_id",
        "route_id",
        "stop_sequence",
        "departure_time",
        (F.col("delay_seconds") > DELAYED_SECONDS).alias("is_delayed"),
        *more,
    )
    return out.select(*ARRIVAL_COLUMNS, *more)


def resolved_calls(spark: SparkSession, root: str, service_date: dt.date | str = SERVICE_DATE) -> DataFrame:
    """Timetable calls of ``root`` parsed on the service date and resolved against
    the loaded trips and the stops."""
    calls = st.normalize_stop_times(read_feed_table(spark, root, "stop_times"), service_date)
    return st.resolve_stop_time_keys(calls, tables.loaded_trips(spark, root), tables.stops(spark, root))


def load_arrivals(
    spark: SparkSession,
    feed_root: str,
    out: str,
    service_date: dt.date | str = SERVICE_DATE,
    seed: int = SEED,
    cap: int | None = None,
) -> DataFrame:
    """Turn the stop_times feed into the arrivals table under ``out``
    (day-partitioned, replacing earlier content) and return the load summary."""
    feed = read_feed_table(spark, feed_root, "stop_times")
    checked = st.validate_stop_times(feed, tables.loaded_trips(spark, feed_root), tables.stops(spark, feed_root), service_date)
    accepted = checked.where(F.col("reason").isNull()).select(*st.CALL_COLUMNS, "route_id")
    if cap is not None:
        accepted = st.capped_stop_times(accepted, cap)
    path = f"{out}/arrivals"
    write_partitioned(build_arrivals(accepted, service_date, seed), path, mode="overwrite")
    stored = spark.read.parquet(path)
    lines = _scalar(feed, F.count(F.lit(1)))
    if cap is None:
        skipped = lines - F.col("total_arrivals")
    else:
        # Lines after the last kept call are neither loaded nor counted as skipped.
        last = _scalar(accepted, F.max("line_no"))
        rejected = checked.where(F.col("reason").isNotNull())
        skipped = _scalar(rejected.where(F.col("line_no") < F.coalesce(last, F.lit(0))), F.count(F.lit(1)))
        skipped = F.when(F.lit(cap) > F.col("total_arrivals"), _scalar(rejected, F.count(F.lit(1)))).otherwise(skipped)
    summary = delay_summary(stored)
    return summary.select(
        lines.alias("lines"),
        F.col("total_arrivals").alias("accepted"),
        skipped.alias("skipped"),
        "total_arrivals",
        "delayed",
        "avg_delay_secs",
        "max_delay_secs",
        "min_delay_secs",
    )


def load_arrivals_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load the stop_times feed of ``root`` for the default service date and seed."""
    return load_arrivals(spark, root, run_folder(spark, "arrivals"))


def load_measured_arrivals(spark: SparkSession, feed_root: str, out: str, service_date: dt.date | str = SERVICE_DATE) -> DataFrame:
    """Turn the timetable and the buses' own reports into the arrivals table under ``out``.

    Every resolved call becomes an arrival; without a report its delay stays NULL.
    The table is day-partitioned and replaces earlier content; report lines that were not used lie in
    ``unused_reports`` beside it.  Returns the stored arrivals.
    """
    calls = resolved_calls(spark, feed_root, service_date)
    reports = observed.parse_reports(read_feed_table(spark, feed_root, "observed_times"), service_date)
    measured = observed.with_reported_delay(calls, reports)
    write_partitioned(build_arrivals(measured, service_date, delay=F.col("delay_seconds")), f"{out}/arrivals")
    stored = spark.read.schema(ARRIVALS_SCHEMA).parquet(f"{out}/arrivals").select(*ARRIVAL_COLUMNS)
    # Every call is stored by now, so the timetable isn't parsed again.
    observed.held_back(reports, stored).write.mode("overwrite").parquet(f"{out}/unused_reports")
    return stored


def load_observed_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Load the measured arrivals of ``root`` for the default service date; each row names its timetable line."""
    stored = load_measured_arrivals(spark, root, run_folder(spark, "measured"))
    return stored.select((F.col("arrival_id") % (1 << 40)).alias("line_no"), *ARRIVAL_COLUMNS[1:])


def measured_calls(spark: SparkSession, root: str, service_date: dt.date | str = SERVICE_DATE) -> DataFrame:
    """Resolved calls of ``root`` with the delay that their bus reported, NULL where none did."""
    reports = observed.parse_reports(read_feed_table(spark, root, "observed_times"), service_date)
    return observed.with_reported_delay(resolved_calls(spark, root, service_date), reports)


def load_filled_arrivals(spark: SparkSession, feed_root: str, out: str, service_date: dt.date | str = SERVICE_DATE) -> DataFrame:
    """Store the arrivals of a service date without gaps under ``out``: delays that no bus reported are estimated.

    ``basis`` tells reported delays from estimates, so that reports can leave these out.  Returns the stored arrivals.
    """
    filled = fill_unreported(measured_calls(spark, feed_root, service_date))
    arrivals = build_arrivals(filled, service_date, delay=F.col("delay_seconds"), more=("basis",))
    write_partitioned(arrivals, f"{out}/arrivals", more=("basis",))
    return spark.read.parquet(f"{out}/arrivals").select(*ARRIVAL_COLUMNS, "basis")


def fill_unreported_calls(spark: SparkSession, root: str) -> DataFrame:
    """Every call of the default service date with its reported or estimated delay, stored with its basis."""
    stored = load_filled_arrivals(spark, root, run_folder(spark, "filled"))
    line_no = (F.col("arrival_id") % (1 << 40)).alias("line_no")
    return stored.select(line_no, "trip_id", "stop_id", "route_id", "scheduled_time", "actual_time", "delay_seconds", "basis")


def normalize_stop_times(spark: SparkSession, root: str) -> DataFrame:
    """Parsed timetable calls of ``root`` on the default service date."""
    return st.normalize_stop_times(read_feed_table(spark, root, "stop_times"), SERVICE_DATE)


def resolve_stop_time_keys(spark: SparkSession, root: str) -> DataFrame:
    """Parsed calls of known trips at known stops, with their route."""
    return resolved_calls(spark, root)


def capped_stop_times(spark: SparkSession, root: str) -> DataFrame:
    """The first 500,000 accepted calls in file order."""
    return st.capped_stop_times(resolved_calls(spark, root), TRIAL_CAP)


def impute_delays_job(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic delays (seed 7) for every resolved call of ``root``."""
    return impute_delays(resolved_calls(spark, root), SEED)


def build_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    """Arrival rows built from every resolved call of ``root`` (seed 7)."""
    return build_arrivals(resolved_calls(spark, root), SERVICE_DATE, SEED)


def clean_routes(spark: SparkSession, root: str) -> DataFrame:
    """The typed routes of ``root``."""
    return tables.routes(spark, root)


def clean_stops(spark: SparkSession, root: str) -> DataFrame:
    """The typed stops of ``root``."""
    return tables.stops(spark, root)


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """The typed trips of ``root`` (orphans included)."""
    return tables.trips(spark, root)


def clean_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The typed service calendar of ``root``."""
    return tables.calendar(spark, root)


def orphan_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips of ``root`` whose route does not exist."""
    return dims.orphan_trips(tables.trips(spark, root), tables.routes(spark, root))


def rejected_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine of held-back feed lines and return it."""
    held = quality.rejected_feed_rows(
        *[read_feed_table(spark, root, f) for f in ("routes", "stops", "trips", "calendar", "stop_times")],
        SERVICE_DATE,
    )
    path = f"{run_folder(spark, 'quarantine')}/rejected_feed_rows"
    held.write.mode("overwrite").partitionBy("source").parquet(path)
    return spark.read.parquet(path).select("source", "line_no", "reason")


def orphan_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrival rows of ``root`` that break a foreign key or disagree with their trip's route."""
    return quality.orphan_arrivals(
        tables.arrivals(spark, root), tables.loaded_trips(spark, root), tables.stops(spark, root), tables.routes(spark, root)
    )


def check_arrival_invariants(spark: SparkSession, root: str) -> DataFrame:
    """Arrival rows of ``root`` breaking a derived-column or route rule."""
    return quality.check_arrival_invariants(tables.arrivals(spark, root), tables.loaded_trips(spark, root))
