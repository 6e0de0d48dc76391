"""Where the timetable and the service differ: lost time between stops, waits of passengers, days without buses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.rounding import round_ratio_long
from headway.sources.dimensions import DAY_COLUMNS


def segment_time_lost(arrivals: DataFrame) -> DataFrame:
    """Mean running time and mean delay gained between neighbouring stops, over all trips.

    A repeated call counts once (its smallest ``arrival_id``).  A trip's calls are put in order of
    scheduled time; where the position on the trip does not rise, the next day's trip begins, and no run joins the two.
    """
    known = arrivals.where("trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL AND delay_seconds IS NOT NULL")
    call = F.expr("min_by(struct(stop_id, delay_seconds), arrival_id) AS call")
    calls = known.groupBy("trip_id", "scheduled_time", "stop_sequence").agg(call)
    in_trip = Window.partitionBy("trip_id").orderBy("scheduled_time", "stop_sequence")
    later = F.lead(F.struct("scheduled_time", "stop_sequence", "call")).over(in_trip)
    runs = calls.withColumn("later", later).where("later.stop_sequence > stop_sequence")
    segments = runs.groupBy(F.col("call.stop_id").alias("from_stop_id"), F.col("later.call.stop_id").alias("to_stop_id")).agg(
        F.count("*").alias("runs"),
        F.expr("sum(unix_seconds(later.scheduled_time) - unix_seconds(scheduled_time)) AS scheduled"),
        F.expr("sum(CAST(later.call.delay_seconds AS BIGINT) - call.delay_seconds) AS lost"),
    )
    return segments.select(
        "from_stop_id", "to_stop_id", "runs", round_ratio_long("scheduled", "runs").alias("avg_scheduled_secs"), round_ratio_long("lost", "runs").alias("avg_lost_secs")
    )


def passenger_excess_wait(arrivals: DataFrame) -> DataFrame:
    """How much longer passengers wait for a route at a stop than the timetable promises.

    Who comes at random waits half the gap between two buses and more often meets a long gap than a short one, so
    the mean wait is the sum of squared gaps over twice their sum.  Buses keep their own order in each of both
    times; no gap spans two days.  Repeated rows make gaps of 0 and change nothing.
    """
    known = arrivals.where("route_id IS NOT NULL AND stop_id IS NOT NULL AND actual_time IS NOT NULL")
    seconds = {"scheduled": F.unix_seconds("scheduled_time"), "actual": F.unix_seconds("actual_time")}
    day = Window.partitionBy("route_id", "stop_id", "day")
    gaps = known.select("route_id", "stop_id", F.to_date("scheduled_time").alias("day"), *[s.alias(n) for n, s in seconds.items()])
    gaps = gaps.select("route_id", "stop_id", *[(F.col(n) - F.lag(n).over(day.orderBy(n))).alias(n) for n in seconds])
    sums = [F.expr(f"sum({n}) AS {n}") for n in seconds] + [F.expr(f"sum({n} * {n}) AS {n}_squares") for n in seconds]
    waits = gaps.groupBy("route_id", "stop_id").agg(*sums).where("scheduled > 0 AND actual > 0")
    waits = waits.select("route_id", "stop_id", *[round_ratio_long(f"{n}_squares", f"2 * {n}").alias(f"{n}_wait_secs") for n in seconds])
    return waits.withColumn("excess_wait_secs", F.col("actual_wait_secs") - F.col("scheduled_wait_secs"))


def _date(text: str) -> Column:
    """The date that eight digits name, NULL if they name none."""
    return F.when(F.col(text).rlike(r"\A[0-9]{8}\z"), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"))


def service_day_coverage(calendar: DataFrame, trips: DataFrame, arrivals: DataFrame) -> DataFrame:
    """For every service: the days that the calendar schedules, the days on which its trips set out, and the days in both.

    A trip sets out on the day of its first call (the smallest position it has), so a run past
    midnight counts once.  Services that only the calendar or only the trips know are listed too; invalid dates schedule nothing.
    """
    # Days are numbered from Monday, 29 December 1969; the k-th weekday occurs (n - k) div 7 + 1 times up to day n.
    runs = calendar.select("service_id", *DAY_COLUMNS, (F.unix_date(_date("start_date")) + 3).alias("start"), (F.unix_date(_date("end_date")) + 3).alias("end"))
    upto = [F.when(F.col(d) == 1, F.floor((F.col("end") - k) / 7) - F.floor((F.col("start") - 1 - k) / 7)).otherwise(0) for k, d in enumerate(DAY_COLUMNS)]
    days = F.when(F.col("start") <= F.col("end"), sum(upto[1:], upto[0])).otherwise(0).cast("bigint")
    runs = runs.select("service_id", "start", "end", F.array(*DAY_COLUMNS).alias("flags"), days.alias("scheduled_days"))
    per_day = arrivals.groupBy("trip_id", F.to_date("scheduled_time").alias("day")).agg(F.min("stop_sequence").alias("first"))
    least = F.min("first").over(Window.partitionBy("trip_id"))
    set_out = per_day.withColumn("least", least).where("first = least").join(trips.select("trip_id", "service_id"), "trip_id")
    seen = set_out.select("service_id", (F.unix_date("day") + 3).alias("day")).distinct()
    covered = F.col("day").between(F.col("start"), F.col("end")) & (F.get("flags", F.pmod("day", F.lit(7))) == 1)
    counts = seen.join(runs, "service_id", "left").groupBy("service_id").agg(F.count("*").alias("arrival_days"), F.count_if(covered).alias("covered_days"))
    services = calendar.select("service_id").union(trips.select("service_id")).distinct()
    every = services.join(runs.select("service_id", "scheduled_days"), "service_id", "left").join(counts, "service_id", "left")
    return every.select("service_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("scheduled_days", "arrival_days", "covered_days")])
