"""Additive delay measures.

Every delay figure the reports publish (counts, means, percentages, extremes,
standard deviations) can be rebuilt exactly from eight additive measures.  The
hourly rollups store them; reports either aggregate them from arrival rows or
combine stored rollup rows, and then share one formatting step.  Averages are
always sum / count of the combined measures, never an average of averages.

All eight are declarative aggregates, so Spark computes them partially on every
task before the shuffle: a key holding a large share of the rows still costs one
row per task in the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = (
    "arrivals",
    "delay_count",
    "delayed_count",
    "on_time_count",
    "delay_sum",
    "delay_sumsq",
    "delay_min",
    "delay_max",
)

# Delays at or below this many seconds count as on time (early included).
ON_TIME_SECONDS = 60
# Delays strictly above this many seconds count as delayed.
DELAYED_SECONDS = 300


def measure_columns(wide_squares: bool = False) -> list[Column]:
    """Aggregate expressions computing the measures from arrival rows.

    ``wide_squares`` sums the squares as ``decimal(38,0)``, for whole-period
    figures over very many rows; hourly buckets fit in a bigint.
    """
    square = "CAST(delay_seconds AS BIGINT) * CAST(delay_seconds AS BIGINT)"
    if wide_squares:
        square = f"CAST({square} AS DECIMAL(38,0))"
    return [
        F.expr("count(1) AS arrivals"),
        F.expr("count(delay_seconds) AS delay_count"),
        F.expr("count_if(is_delayed) AS delayed_count"),
        F.expr(f"count_if(delay_seconds <= {ON_TIME_SECONDS}) AS on_time_count"),
        F.expr("sum(CAST(delay_seconds AS BIGINT)) AS delay_sum"),
        F.expr(f"sum({square}) AS delay_sumsq"),
        F.expr("min(delay_seconds) AS delay_min"),
        F.expr("max(delay_seconds) AS delay_max"),
    ]


def combine_columns(wide_squares: bool = True) -> list[Column]:
    """Aggregate expressions combining stored measure rows into coarser ones."""
    sumsq = "CAST(delay_sumsq AS DECIMAL(38,0))" if wide_squares else "delay_sumsq"
    return [
        F.expr("sum(arrivals) AS arrivals"),
        F.expr("sum(delay_count) AS delay_count"),
        F.expr("sum(delayed_count) AS delayed_count"),
        F.expr("sum(on_time_count) AS on_time_count"),
        F.expr("sum(delay_sum) AS delay_sum"),
        F.expr(f"sum({sumsq}) AS delay_sumsq"),
        F.expr("min(delay_min) AS delay_min"),
        F.expr("max(delay_max) AS delay_max"),
    ]


def measures_by(arrivals: DataFrame, keys: Sequence[str | Column], wide_squares: bool = True) -> DataFrame:
    """Measures per key over arrival rows (NULL keys form their own group)."""
    return arrivals.groupBy(*keys).agg(*measure_columns(wide_squares))


def combine_by(rollup: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Measures per key from stored measure rows."""
    if keys:
        return rollup.groupBy(*keys).agg(*combine_columns())
    return rollup.agg(*combine_columns())


def sample_stddev_sql(count: str = "delay_count", total: str = "delay_sum", sumsq: str = "delay_sumsq") -> str:
    """SQL text: sample standard deviation from exact sums; NULL when count < 2."""
    n = f"CAST({count} AS DECIMAL(38,0))"
    s = f"CAST({total} AS DECIMAL(38,0))"
    q = f"CAST({sumsq} AS DECIMAL(38,0))"
    var = f"greatest(CAST({n} * {q} - {s} * {s} AS DOUBLE), 0.0) / CAST({n} * ({n} - 1) AS DOUBLE)"
    return f"(CASE WHEN {count} >= 2 THEN sqrt({var}) END)"


def sample_stddev() -> Column:
    """Sample standard deviation of the delays from the measure columns."""
    return F.expr(sample_stddev_sql())
