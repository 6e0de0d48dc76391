"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ("feed_routes", "feed_stops", "feed_calendar", "feed_trips", "feed_stop_times", "feed_observed_times", "bus_arrivals")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    """A plain Python value: NULL-likes to None, numbers to float, times to naive UTC."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(norm(v) for v in rec) for rec in df.itertuples(index=False)]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> None:
    """Equal as multisets (or as sequences when ``ordered``); floats within 1e-9 relative."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    a, b = (got, want) if ordered else (sorted(got, key=_key), sorted(want, key=_key))
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(v)), f"row {i}: {x} != {y}"
            else:
                assert u == v, f"row {i}: {x} != {y}"
