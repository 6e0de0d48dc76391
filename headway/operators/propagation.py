"""Stop-to-stop delay propagation along trips, safe against very large trips.

The previous stop's delay is a ``lag`` over the trip's rows ordered by
``stop_sequence`` (NULL last), then ``arrival_id``.  A window partitioned by
trip puts every row of a trip into one task, which is right for ordinary trips
(tens of calls) but would stall on a trip holding a large share of the table.
So trips are split by size first, from a per-trip count aggregate:

* ordinary trips use the per-trip window directly (one shuffle on ``trip_id``);
* hot trips, those with more than ``max(HOT_TRIP_ROWS, rows / MAX_HOT_TRIPS)``
  rows, are range-partitioned on (trip, sequence, id), so one trip spreads over
  many tasks in contiguous chunks.  Each chunk computes its own ``lag``; the
  first row of a chunk takes the last delay of the trip's previous chunk from a
  per-chunk summary (one row per chunk, broadcast).  The chunk numbering is
  fixed by checkpointing the range-partitioned rows, so recomputation after a
  lost executor cannot renumber chunks.

The threshold guarantees fewer than ``MAX_HOT_TRIPS`` hot trips, which bounds
the id list that is broadcast to split the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOT_TRIP_ROWS = 1_000_000
MAX_HOT_TRIPS = 100_000

OUTPUT = ("arrival_id", "trip_id", "stop_sequence", "stop_id", "delay_seconds", "prev_stop_delay", "delay_change")


def _order() -> list[Column]:
    return [F.col("stop_sequence").asc_nulls_last(), F.col("arrival_id").asc()]


def trip_stats(arrivals: DataFrame) -> DataFrame:
    """Rows and delayed rows per (non-NULL) trip."""
    return (
        arrivals.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.expr("count(1) AS rows"), F.expr("count_if(is_delayed) AS delayed"))
    )


def hot_threshold(total_rows: int) -> int:
    """Row count above which a trip is processed in chunks."""
    return max(HOT_TRIP_ROWS, math.ceil(total_rows / MAX_HOT_TRIPS))


def _lag_in_trip(rows: DataFrame) -> DataFrame:
    in_trip = Window.partitionBy("trip_id").orderBy(*_order())
    return rows.withColumn("prev_stop_delay", F.lag("delay_seconds").over(in_trip))


def _lag_in_chunks(rows: DataFrame) -> DataFrame:
    """``prev_stop_delay`` for rows of hot trips, computed chunk by chunk."""
    ranged = rows.repartitionByRange(F.col("trip_id"), *_order())
    chunked = ranged.withColumn("_chunk", F.spark_partition_id()).checkpoint(eager=True)
    in_chunk = Window.partitionBy("trip_id", "_chunk").orderBy(*_order())
    local = chunked.withColumn("_prev", F.lag("delay_seconds").over(in_chunk)).withColumn(
        "_pos", F.row_number().over(in_chunk)
    )
    last = chunked.groupBy("trip_id", "_chunk").agg(
        F.expr("max_by(delay_seconds, struct(stop_sequence IS NULL, stop_sequence, arrival_id)) AS _last")
    )
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy("trip_id").orderBy("_chunk"))).drop("_last")
    joined = local.join(F.broadcast(carry), ["trip_id", "_chunk"], "left")
    prev = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    return joined.withColumn("prev_stop_delay", prev).drop("_chunk", "_prev", "_pos", "_carry")


def previous_delays(rows: DataFrame, hot_trips: list[str]) -> DataFrame:
    """Rows with ``prev_stop_delay`` and ``delay_change``; ``hot_trips`` go through chunks."""
    if hot_trips:
        hot = rows.sparkSession.createDataFrame([(t,) for t in hot_trips], "trip_id string")
        ordinary = _lag_in_trip(rows.join(F.broadcast(hot), "trip_id", "left_anti"))
        chunked = _lag_in_chunks(rows.join(F.broadcast(hot), "trip_id", "left_semi"))
        with_prev = ordinary.unionByName(chunked.select(*ordinary.columns))
    else:
        with_prev = _lag_in_trip(rows)
    return with_prev.withColumn("delay_change", F.col("delay_seconds") - F.col("prev_stop_delay"))


def propagation_all(arrivals: DataFrame, min_delayed: int = 3) -> DataFrame:
    """Delay changes for every trip with more than ``min_delayed`` delayed rows.

    For ordinary trips the qualifying count and the previous delay are two
    windows over the same trip partitioning, so those rows are shuffled once.
    No very large trip goes there, whether it qualifies or not.
    """
    stats = trip_stats(arrivals).persist()
    try:
        total = stats.agg(F.expr("sum(rows) AS n")).first()["n"] or 0
        big = stats.where(F.col("rows") > hot_threshold(total)).select("trip_id", "delayed").collect()
        hot = [r["trip_id"] for r in big]
        qualifying = [r["trip_id"] for r in big if r["delayed"] > min_delayed]
    finally:
        stats.unpersist()
    rows = arrivals.where(F.col("trip_id").isNotNull())
    if hot:
        hot_ids = F.broadcast(arrivals.sparkSession.createDataFrame([(t,) for t in hot], "trip_id string"))
        ordinary = rows.join(hot_ids, "trip_id", "left_anti")
    else:
        ordinary = rows
    counted = ordinary.withColumn("_delayed", F.count_if(F.col("is_delayed")).over(Window.partitionBy("trip_id")))
    with_prev = _lag_in_trip(counted).where(F.col("_delayed") > min_delayed).drop("_delayed")
    if qualifying:
        chunked = _lag_in_chunks(rows.where(F.col("trip_id").isin(qualifying)))
        with_prev = with_prev.unionByName(chunked.select(*with_prev.columns))
    return with_prev.withColumn("delay_change", F.col("delay_seconds") - F.col("prev_stop_delay")).select(*OUTPUT)


def propagation_first(arrivals: DataFrame, trips: int = 5, min_delayed: int = 3) -> DataFrame:
    """Delay changes for the ``trips`` smallest qualifying trip ids.  The chosen
    ids become a literal ``IN`` list, which reaches the Parquet scan."""
    chosen = (
        trip_stats(arrivals).where(F.col("delayed") > min_delayed).orderBy("trip_id").limit(trips).collect()
    )
    ids = [r["trip_id"] for r in chosen]
    hot = [r["trip_id"] for r in chosen if r["rows"] > HOT_TRIP_ROWS]
    rows = arrivals.where(F.col("trip_id").isin(ids)) if ids else arrivals.where(F.lit(False))
    return previous_delays(rows, hot)
