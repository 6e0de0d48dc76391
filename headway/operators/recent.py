"""Most-recent lookups: the newest arrivals per route, stop or trip.

``row_number() <= n`` over a per-key window is planned by Spark as a
``WindowGroupLimit``: every task first keeps only its own newest ``n`` rows per
key, before the shuffle, so a key holding a large share of the table still
sends at most ``n`` rows per task to the final window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.sources.feed import ARRIVAL_COLUMNS


def _newest_first():
    return (F.col("scheduled_time").desc(), F.col("arrival_id").desc())


def recent_arrivals(arrivals: DataFrame, by: str, n: int = 5, delayed_only: bool = False) -> DataFrame:
    """The ``n`` newest rows (by scheduled time, then larger ``arrival_id``) per
    value of ``by`` (NULL is its own group), with ``recency`` 1 for the newest."""
    rows = arrivals.where(F.col("is_delayed")) if delayed_only else arrivals
    w = Window.partitionBy(by).orderBy(*_newest_first())
    ranked = rows.select(*ARRIVAL_COLUMNS, F.row_number().over(w).alias("recency"))
    return ranked.where(F.col("recency") <= n)


def recent_delayed_arrivals(arrivals: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` newest delayed rows across the network, newest first.

    A global top-``n``: each task keeps its own newest ``n`` and one task merges
    them, so the work is bounded by ``n`` per task, not by the table.
    """
    top = arrivals.where(F.col("is_delayed")).orderBy(*_newest_first()).limit(n)
    w = Window.orderBy(*_newest_first())
    return top.select(*ARRIVAL_COLUMNS, F.row_number().over(w).alias("recency"))
