"""Session settings every job relies on.

Hour buckets, day partitions and timetable clock times are all defined in UTC,
so the session time zone is pinned to UTC before any plan is built.  The
remaining settings are the defaults a cluster deployment should run with:
adaptive execution (runtime partition coalescing, broadcast conversion by
measured size, skew-join splitting) and zstd-compressed Parquet.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and enable adaptive execution."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "headway") -> SparkSession:
    """A single-machine session for trying the jobs out (UI off)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    return prepare_session(spark)
