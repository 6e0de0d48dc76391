"""Timetable clock times.

Timetables write times as ``H:MM:SS`` counted from the start of the service day;
hours pass 23 for trips after midnight and nothing is range-checked, so
``25:10:00`` is 01:10 on the next day and ``08:75:99`` is 09:16:39.  A time is
turned into a timestamp as *service date 00:00 UTC + h hours + m minutes + s
seconds* with JVM expressions, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from headway.functions.text import WHITESPACE_CLASS, sql_literal, strip_sql

# One part of a clock time: optional surrounding white space, optional sign, digits.
_PART = rf"^{WHITESPACE_CLASS}*[+-]?[0-9]+{WHITESPACE_CLASS}*$"
PLAIN = r"^[0-9]{1,3}:[0-9]{2}:[0-9]{2}\z"


def clock_offset_sql(col: str) -> str:
    """SQL text: seconds after the start of the service day, or NULL when the
    text does not parse (fewer than three ``:``-separated parts or a
    non-integer among the first three; further parts are ignored)."""
    # Nearly all times are plain digits, which need no trimming of parts.
    digits = f"rlike({col}, {sql_literal(PLAIN)})"
    plain = f"CAST(substr({col}, 1, length({col}) - 6) AS BIGINT) * 3600 + CAST(substr({col}, -5, 2) AS BIGINT) * 60 + CAST(substr({col}, -2) AS BIGINT)"
    part = f"CASE WHEN rlike(p, {sql_literal(_PART)}) THEN try_cast({strip_sql('p')} AS INT) END"
    parts = f"split({strip_sql(col)}, ':')"
    return f"CASE WHEN {digits} THEN {plain} WHEN size({parts}) >= 3 THEN aggregate(slice({parts}, 1, 3), 0L, (total, p) -> total * 60 + {part}) END"


def service_day_start(service_date: dt.date | str) -> int:
    """Epoch seconds of 00:00 UTC on the service date."""
    if isinstance(service_date, str):
        service_date = dt.date.fromisoformat(service_date)
    midnight = dt.datetime(service_date.year, service_date.month, service_date.day, tzinfo=dt.timezone.utc)
    return int(midnight.timestamp())


def clock_timestamp_sql(col: str, service_date: dt.date | str) -> str:
    """SQL text: the clock time on the service date as a timestamp (NULL when it does not parse)."""
    return f"timestamp_seconds({service_day_start(service_date)} + {clock_offset_sql(col)})"
