"""Forecasting a bus's delay at its next stop from its delays at the stops before.

A trip that has been late tends to stay late, while a single late call says little.  So the forecast
looks at how late the trip has been in its last hours and at how many calls that rests on, and
answers with the median delay that followed the same picture in the past.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Earlier calls of a trip_id belong to the same run if they are at most this old.
RUN_HOURS = 6
# Five minutes late or two hours late differ less than on time and five minutes late.
LATE_SECONDS = 300
MOST_CALLS = 1024
LEAST_EXAMPLES = 20


def _in_run(value: str) -> Column:
    """Sum of ``value`` over the trip's calls scheduled strictly earlier, but not before the run: two sums that only grow."""
    by_time = Window.partitionBy("trip_id").orderBy(F.unix_micros("scheduled_time"))
    earlier, too_old = (F.sum(value).over(by_time.rangeBetween(Window.unboundedPreceding, last)) for last in (-1, -RUN_HOURS * 3_600_000_000 - 1))
    return F.coalesce(earlier, F.lit(0)) - F.coalesce(too_old, F.lit(0))


def with_history(arrivals: DataFrame) -> DataFrame:
    """``arrivals`` with ``calls_so_far`` (its logarithm) and ``late_so_far`` (-10 to 10), in whole steps.

    Rows without a trip have no history.
    """
    lateness = F.round(1000 * F.tanh(F.col("delay_seconds") / LATE_SECONDS)).cast("bigint")
    on_trip = arrivals.where("trip_id IS NOT NULL").withColumns({"_known": F.col("delay_seconds").isNotNull().cast("bigint"), "_late": lateness})
    seen = on_trip.withColumns({"_n": _in_run("_known"), "_sum": _in_run("_late")})
    calls = F.floor(F.log2(F.least(F.col("_n"), F.lit(MOST_CALLS)) + 1)).cast("int")
    late = F.when(F.col("_n") > 0, F.floor(F.col("_sum") / F.col("_n") / 100)).otherwise(0).cast("int")
    seen = seen.select(*arrivals.columns, calls.alias("calls_so_far"), late.alias("late_so_far"))
    return seen.unionByName(arrivals.where("trip_id IS NULL").withColumns({"calls_so_far": F.lit(0), "late_so_far": F.lit(0)}))


def forecast_delays(arrivals: DataFrame, since: dt.datetime) -> DataFrame:
    """``arrival_id, predicted_delay_secs`` for every arrival scheduled from ``since`` on, learned from those before.

    Where fewer than ``LEAST_EXAMPLES`` past calls had the same picture, the median of all past delays is
    forecast, and 0 if there are none.
    """
    rows, start = arrivals.select("arrival_id", "trip_id", "scheduled_time", "delay_seconds"), F.lit(since.replace(tzinfo=since.tzinfo or dt.timezone.utc))
    learnable = (F.col("scheduled_time") < start) & F.col("delay_seconds").isNotNull()
    history = with_history(rows)
    # At most 21 steps of lateness by 11 of calls, whatever the size of the past.
    learned = history.where(learnable).groupBy("calls_so_far", "late_so_far").agg(F.median("delay_seconds").alias("usual"), F.count("*").alias("examples"))
    overall = rows.where(learnable).agg(F.median("delay_seconds")).scalar()
    found = history.where(F.col("scheduled_time") >= start).join(
        F.broadcast(learned.where(F.col("examples") >= LEAST_EXAMPLES)), ["calls_so_far", "late_so_far"], "left"
    )
    return found.select("arrival_id", F.coalesce("usual", overall, F.lit(0.0)).alias("predicted_delay_secs"))
