"""Timetable editions: every version that a route, stop or trip has had, and since when.

A new edition of the feeds ends the versions that it changes or lacks and begins new ones, so arrivals
of any day can be read with the timetable of that day.  Each load writes the versions to a new folder, named
by its number and the edition's date; readers take the last one that was written to its end.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sources.dimensions import ROUTE_COLUMNS, STOP_COLUMNS, TRIP_COLUMNS
from headway.sources.records import path_exists

# The key comes first.
FEEDS = {"routes": ROUTE_COLUMNS, "stops": STOP_COLUMNS, "trips": TRIP_COLUMNS}
TYPES = {"route_type": "int", "stop_lat": "decimal(10,6)", "stop_lon": "decimal(10,6)"}
VERSION_COLUMNS = ("feed", "id", "valid_from", "valid_to", "fields")
SCHEMA = "feed string, id string, valid_from date, valid_to date, fields array<string>"


def _loads(spark: SparkSession, path: str) -> list[tuple[int, dt.date, str]]:
    """Number, edition and folder of every finished load, in order."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in found if path_exists(spark, f"{f.getPath()}/_SUCCESS")]
    return sorted((int(n[:6]), dt.date.fromisoformat(n[7:]), f"{path}/{n}") for n in names)


def _read(spark: SparkSession, folder: str | None) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(folder).select(*VERSION_COLUMNS) if folder else spark.createDataFrame([], SCHEMA)


def versions(spark: SparkSession, path: str) -> DataFrame:
    """Every stored version: ``feed, id, valid_from, valid_to`` (NULL while it holds) and ``fields``, its other columns as text."""
    loads = _loads(spark, path.rstrip("/"))
    return _read(spark, loads[-1][2] if loads else None)


def load_edition(spark: SparkSession, path: str, edition: dt.date, feeds: dict[str, DataFrame]) -> DataFrame:
    """Brings the store at ``path`` to a new edition of all ``feeds`` (clean tables by name) and returns its versions.

    Loading an edition again replaces what it did the first time; an edition older than the last one is refused.
    """
    path = path.rstrip("/")
    loads = _loads(spark, path)
    if loads and edition < loads[-1][1]:
        raise ValueError(f"the store holds a later edition than {edition}: {loads[-1][1]}")
    earlier = [folder for _, day, folder in loads if day < edition]
    stored = _read(spark, earlier[-1] if earlier else None)
    rows = [
        feeds[feed].select(F.lit(feed).alias("feed"), F.col(key).alias("id"), F.array(*[F.col(c).cast("string") for c in others]).alias("new"))
        for feed, (key, *others) in FEEDS.items()
    ]
    both = stored.where("valid_to IS NULL").join(reduce(DataFrame.unionByName, rows), ["feed", "id"], "full_outer")
    day, null = F.lit(edition), F.lit(None).cast("date")

    def version(begin, end, fields):
        return F.struct(begin.alias("valid_from"), end.alias("valid_to"), fields.alias("fields"))

    old, new = F.col("fields"), F.col("new")
    kept = F.array(version(F.col("valid_from"), null, old))
    changed = F.filter(F.array(version(F.col("valid_from"), day, old), version(day, null, new)), lambda v: v["fields"].isNotNull())
    current = both.select("feed", "id", F.explode(F.when(old.eqNullSafe(new), kept).otherwise(changed)).alias("v")).select("feed", "id", "v.*")
    after = stored.where("valid_to IS NOT NULL").unionByName(current)
    folder = f"{path}/{(loads[-1][0] if loads else 0) + 1:06d}-{edition}"
    after.repartitionByRange("feed", "id").sortWithinPartitions("feed", "id").write.parquet(folder)
    return _read(spark, folder)


def _typed(feed: str) -> list:
    return [F.get("fields", F.lit(i)).cast(TYPES.get(c, "string")).alias(c) for i, c in enumerate(FEEDS[feed][1:])]


def timetable_at(spark: SparkSession, path: str, feed: str, day: dt.date) -> DataFrame:
    """The typed routes, stops or trips that held on ``day``."""
    held = versions(spark, path).where((F.col("feed") == feed) & (F.col("valid_from") <= F.lit(day)))
    held = held.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return held.select(F.col("id").alias(FEEDS[feed][0]), *_typed(feed))


def of_their_time(spark: SparkSession, path: str, feed: str, arrivals: DataFrame) -> DataFrame:
    """``arrivals`` with a column named ``feed``: what their route, stop or trip was on the day they were scheduled.

    It is NULL for ids that had no version then.
    """
    found = versions(spark, path).where(F.col("feed") == feed).select("id", "valid_from", "valid_to", F.struct(*_typed(feed)).alias(feed))
    day = F.to_date(arrivals["scheduled_time"])
    held = (found["valid_from"] <= day) & (found["valid_to"].isNull() | (found["valid_to"] > day))
    return arrivals.join(found, (arrivals[FEEDS[feed][0]] == found["id"]) & held, "left").select(*[arrivals[c] for c in arrivals.columns], feed)
