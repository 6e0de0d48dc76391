"""Reading the raw timetable feed and the stored tables.

A feed arrives as headered CSV files (``routes.txt``, ``stops.txt``,
``trips.txt``, ``calendar.txt``, ``stop_times.txt``).  Every field is kept as a
string exactly as written, plus ``line_no``, the row's line in its file (the
header is line 1).  First-wins de-duplication is defined on ``line_no``, so the
number must follow file order even when a file is split across many tasks.

Feeds that were already staged as Parquet (one table per file with the same
string columns and ``line_no``) are read with :func:`read_table`.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from headway.session import prepare_session
from headway.sources.records import path_exists, read_csv_fields

FEED_FILES = ("routes", "stops", "trips", "calendar", "stop_times")

# Columns each feed file provides, in the typed tables' terms.
FEED_COLUMNS = {
    "routes": ("route_id", "agency_id", "route_short_name", "route_long_name", "route_type"),
    "stops": ("stop_id", "stop_code", "stop_name", "stop_desc", "stop_lat", "stop_lon", "zone_id"),
    "trips": ("route_id", "service_id", "trip_id", "trip_headsign", "shape_id"),
    "calendar": (
        "service_id",
        "monday",
        "tuesday",
        "wednesday",
        "thursday",
        "friday",
        "saturday",
        "sunday",
        "start_date",
        "end_date",
    ),
    "stop_times": ("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence", "pickup_type"),
    "observed_times": ("trip_id", "stop_id", "stop_sequence", "observed_time"),
}

ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("scheduled_time", T.TimestampType()),
        T.StructField("actual_time", T.TimestampType()),
        T.StructField("delay_seconds", T.IntegerType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("stop_sequence", T.IntegerType()),
        T.StructField("departure_time", T.TimestampType()),
        T.StructField("is_delayed", T.BooleanType()),
    ]
)
ARRIVAL_COLUMNS = tuple(f.name for f in ARRIVALS_SCHEMA.fields)


def table_path(root: str, name: str) -> str:
    """Location of a table under a data root: ``<root>/<name>.parquet`` when that
    exists (a single file or folder), else ``<root>/<name>``."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    if "://" in root and not root.startswith("file://"):
        return candidate
    local = candidate[len("file://") :] if candidate.startswith("file://") else candidate
    if os.path.exists(local):
        return candidate
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A stored table under ``root`` by name: ``<name>.parquet`` (a file or a
    folder), else the folder ``<name>``.  A known ``schema`` spares Spark the
    job that infers it from the file footers."""
    prepare_session(spark)
    reader = spark.read if schema is None else spark.read.schema(schema)
    first = table_path(root, name)
    second = f"{root.rstrip('/')}/{name}" if first.endswith(".parquet") else f"{first}.parquet"
    try:
        return reader.parquet(first)
    except AnalysisException:
        return reader.parquet(second)


def _single_file(path: str) -> bool:
    local = path[len("file://") :] if path.startswith("file://") else path
    return "://" not in local and os.path.isfile(local)


def read_arrivals(spark: SparkSession, root: str, name: str = "bus_arrivals") -> DataFrame:
    """The arrivals fact table with its ten columns (a day-partition column, if
    stored, is dropped)."""
    known = ARRIVALS_SCHEMA if _single_file(table_path(root, name)) else None
    return read_table(spark, root, name, known).select(*ARRIVAL_COLUMNS)


def feed_schema(feed: str) -> T.StructType:
    """The raw schema of a staged feed table: ``line_no`` and string fields."""
    fields = [T.StructField("line_no", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in FEED_COLUMNS[feed]]
    return T.StructType(fields)


# Value a column takes when a feed file's header lacks it (None: NULL).  Fields
# that are present but empty stay ''.
ABSENT_DEFAULTS = {
    "routes": {"agency_id": "", "route_short_name": "", "route_long_name": "", "route_type": "3"},
    "stops": {"stop_code": "", "stop_name": "", "stop_desc": None, "stop_lat": None, "stop_lon": None, "zone_id": ""},
    "trips": {"service_id": "", "trip_headsign": None, "shape_id": ""},
    "calendar": {
        "monday": "0",
        "tuesday": "0",
        "wednesday": "0",
        "thursday": "0",
        "friday": "0",
        "saturday": "0",
        "sunday": "0",
        "start_date": "",
        "end_date": "",
    },
    "stop_times": {"departure_time": "", "stop_sequence": "0", "pickup_type": None},
    "observed_times": {},
}

# Columns a feed file must have.
REQUIRED_COLUMNS = {
    "routes": ("route_id",),
    "stops": ("stop_id",),
    "trips": ("trip_id", "route_id"),
    "calendar": ("service_id",),
    "stop_times": ("trip_id", "stop_id", "arrival_time"),
    "observed_times": ("trip_id", "stop_id", "stop_sequence", "observed_time"),
}


def read_feed_table(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """One feed of a data folder: the staged table ``feed_<name>`` when present,
    else the CSV file ``<name>.txt``.  String columns plus ``line_no``."""
    root = root.rstrip("/")
    staged = path_exists(spark, f"{root}/feed_{feed}.parquet") or path_exists(spark, f"{root}/feed_{feed}")
    if not staged and path_exists(spark, f"{root}/{feed}.txt"):
        return read_feed_csv(spark, f"{root}/{feed}.txt", feed)
    return read_table(spark, root, f"feed_{feed}", feed_schema(feed))


def read_feed_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a headered feed CSV file (or a folder of them, one header each) as strings.

    Fields come back as :func:`headway.sources.records.read_csv_fields` says, line
    breaks in quotes included.  ``line_no`` is the line a record begins on; in a
    folder, lines are numbered on from file to file, so no number occurs twice.
    """
    prepare_session(spark)
    fields = read_csv_fields(spark, path, FEED_COLUMNS[feed], REQUIRED_COLUMNS[feed], ABSENT_DEFAULTS[feed])
    return fields.withColumnRenamed("_line", "line_no")


def imported_records(spark: SparkSession, folder: str, feeds: tuple[str, ...] = FEED_FILES) -> DataFrame:
    """Every record of the feeds' CSV files (``<folder>/<feed>.txt``) whose headers also name a ``line_no``:
    ``feed``, ``line_no`` and ``fields``, the others in the order of ``FEED_COLUMNS``."""
    prepare_session(spark)
    parts = []
    for feed in feeds:
        columns = FEED_COLUMNS[feed]
        records = read_csv_fields(spark, f"{folder.rstrip('/')}/{feed}.txt", ("line_no", *columns), ("line_no",))
        parts.append(records.select(F.lit(feed).alias("feed"), F.col("line_no").cast("bigint").alias("line_no"), F.array(*columns).alias("fields")))
    return reduce(DataFrame.unionByName, parts)
