"""What the buses' own reports tell beyond single delays: delays of calls in between, missed connections.

``calls`` are timetable calls of one service date with ``delay_seconds``, NULL where no bus reported
(:func:`headway.sources.observed.with_reported_delay`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.rounding import round_ratio_long

CHANGE_SECONDS = 15 * 60
# A stop's calls are looked at a day at a time.
DAY_SECONDS = 24 * 3600
CHANGE_COLUMNS = ["stop_id", "from_route_id", "to_route_id", "connections", "missed"]
CHANGES = "stop_id string, from_route_id string, to_route_id string, connections bigint, missed bigint"


def fill_unreported(calls: DataFrame) -> DataFrame:
    """``calls`` with an estimated delay where none was reported, and ``basis``, which tells the two apart.

    A delay changes evenly between the nearest reported calls of the trip ('between'); before the
    first and after the last of them it stays ('one side').  A trip that never reported keeps its NULLs ('none').
    """
    own = F.struct(F.unix_seconds("scheduled_time").alias("at"), F.col("delay_seconds").cast("bigint").alias("delay"))
    known = F.when(F.col("delay_seconds").isNotNull(), own)
    # Both look back, the second one from the trip's end: a frame that grows is read once.
    onward = Window.partitionBy("trip_id").orderBy("scheduled_time", "line_no")
    backward = Window.partitionBy("trip_id").orderBy(F.desc("scheduled_time"), F.desc("line_no"))
    frame = (Window.unboundedPreceding, Window.currentRow)
    near = calls.withColumn("before", F.last(known, True).over(onward.rowsBetween(*frame)))
    near = near.withColumn("after", F.last(known, True).over(backward.rowsBetween(*frame)))
    span = "(after.at - before.at)"
    on_line = round_ratio_long(f"before.delay * {span} + (after.delay - before.delay) * (unix_seconds(scheduled_time) - before.at)", span)
    basis = (
        F.when(F.col("delay_seconds").isNotNull(), "reported")
        .when(F.col("before").isNotNull() & F.col("after").isNotNull(), "between")
        .when(F.col("before").isNotNull() | F.col("after").isNotNull(), "one side")
        .otherwise("none")
    )
    filled = F.coalesce("delay_seconds", on_line, "before.delay", "after.delay").cast("int")
    return near.withColumn("basis", basis).withColumn("delay_seconds", filled).select(*calls.columns, "basis")


def count_changes(calls: pa.Table, within: int) -> pa.Table:
    """Connections and missed ones between each two routes, from the ``own`` calls of one stop to any of its ``calls``."""
    calls = calls.sort_by([("route_id", "ascending"), ("at", "ascending"), ("line_no", "ascending")])
    coded = calls["route_id"].combine_chunks().dictionary_encode()
    names, routes = coded.dictionary, coded.indices.to_numpy()
    at, came = calls["at"].to_numpy(), calls["came"].cast("double").to_numpy()
    first = calls["own"].to_numpy() & ~np.isnan(came)
    left, left_at, left_came = routes[first], at[first], came[first]
    found = []
    for to in range(len(names)):
        mine = slice(np.searchsorted(routes, to), np.searchsorted(routes, to, "right"))
        due, due_came = at[mine], came[mine]
        following = np.minimum(np.searchsorted(due, left_at), len(due) - 1)
        wait = due[following] - left_at
        counted = (wait >= 0) & (wait <= within) & ~np.isnan(due_came[following]) & (left != to)
        missed = counted & (left_came > due_came[following])
        sums = np.bincount(left[counted], minlength=len(names)), np.bincount(left[missed], minlength=len(names))
        origins = np.flatnonzero(sums[0])
        found.append((origins, np.full(len(origins), to), sums[0][origins], sums[1][origins]))
    origins, to, connections, missed = (np.concatenate(x) for x in zip(*found, strict=True))
    stop = pa.repeat(calls["stop_id"][0], len(to))
    return pa.table([stop, names.take(pa.array(origins)), names.take(pa.array(to)), connections, missed], CHANGE_COLUMNS)


def missed_connections(calls: DataFrame, within: int = CHANGE_SECONDS) -> DataFrame:
    """How many connections between two routes at a stop the timetable offers, and how many were missed.

    A connection leads from a call to another route's next one at the same stop, at most ``within`` seconds later.
    It is missed if the first bus came after the second, and not counted unless both reported.
    Repeated timetable lines count once.
    """
    once = calls.groupBy(*[c for c in calls.columns if c != "line_no"]).agg(F.min("line_no").alias("line_no"))
    once = once.select("stop_id", "route_id", "line_no", F.expr("unix_seconds(scheduled_time) AS at"), F.expr("unix_seconds(scheduled_time) + delay_seconds AS came"))
    # The next bus after a call late in one day may come early on the following one, so that bus is sent to both.
    day, earlier = (F.floor((F.col("at") - seconds) / DAY_SECONDS) for seconds in (0, within))
    days = once.withColumn("own", day).withColumn("day", F.explode(F.array_compact(F.array_distinct(F.array(day, earlier)))))
    days = days.withColumn("own", F.col("own") == F.col("day")).where("stop_id IS NOT NULL AND route_id IS NOT NULL")
    counted = days.groupBy("stop_id", "day").applyInArrow(lambda at_stop: count_changes(at_stop, within), CHANGES)
    return counted.groupBy("stop_id", "from_route_id", "to_route_id").agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
