"""The feed cleaning rules restated in plain SQL (DuckDB dialect) over the raw
feed tables, used to cross-check the Spark cleaners on the same files.

Each constant is a complete query over tables named as the feed tables
(``feed_routes``, ``feed_stops``, ``feed_trips``, ``feed_calendar``).  The
``*_CTE`` constants are the same rules as named sub-queries for reuse by other
checking queries.
"""

from __future__ import annotations

# White space removed by trimming (RE2 syntax): ASCII white space, Unicode
# separators, U+001C..U+001F and NEXT LINE.
WS = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]"


def trim_sql(col: str) -> str:
    """SQL text trimming ``col`` of leading and trailing white space."""
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def int_ok_sql(col: str) -> str:
    """SQL text: the trimmed value is an integer text that fits an INTEGER."""
    t = trim_sql(col)
    return f"coalesce(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS INTEGER) IS NOT NULL, false)"


def coord_ok_sql(col: str) -> str:
    """SQL text: NULL, empty, or a decimal number with absolute value below 10000."""
    t = trim_sql(col)
    number = (
        f"regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND abs(TRY_CAST({t} AS DECIMAL(38,20))) < 10000"
    )
    return f"({col} IS NULL OR {col} = '' OR coalesce({number}, false))"


def coord_sql(col: str) -> str:
    """SQL text: the coordinate as DECIMAL(10,6), NULL when empty."""
    t = trim_sql(col)
    return f"CASE WHEN {col} IS NULL OR {col} = '' THEN NULL ELSE round(TRY_CAST({t} AS DECIMAL(38,20)), 6)::DECIMAL(10,6) END"


ROUTES_VALIDATED_CTE = f"""
routes_validated AS (
    SELECT line_no,
           {trim_sql('route_id')} AS route_id,
           {trim_sql('agency_id')} AS agency_id,
           {trim_sql('route_short_name')} AS route_short_name,
           {trim_sql('route_long_name')} AS route_long_name,
           TRY_CAST({trim_sql('route_type')} AS INTEGER) AS route_type,
           CASE WHEN route_id IS NULL OR agency_id IS NULL OR route_short_name IS NULL
                     OR route_long_name IS NULL OR route_type IS NULL THEN 'missing field'
                WHEN NOT {int_ok_sql('route_type')} THEN 'bad integer' END AS reason
    FROM feed_routes
)"""

ROUTES_CTE = f"""{ROUTES_VALIDATED_CTE},
routes AS (
    SELECT route_id, agency_id, route_short_name, route_long_name, route_type
    FROM (SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY line_no) AS rn
          FROM routes_validated WHERE reason IS NULL)
    WHERE rn = 1
)"""

STOPS_VALIDATED_CTE = f"""
stops_validated AS (
    SELECT line_no,
           {trim_sql('stop_id')} AS stop_id,
           {trim_sql('stop_code')} AS stop_code,
           {trim_sql('stop_name')} AS stop_name,
           {coord_sql('stop_lat')} AS stop_lat,
           {coord_sql('stop_lon')} AS stop_lon,
           {trim_sql('zone_id')} AS zone_id,
           CASE WHEN stop_id IS NULL OR stop_code IS NULL OR stop_name IS NULL OR zone_id IS NULL THEN 'missing field'
                WHEN NOT ({coord_ok_sql('stop_lat')} AND {coord_ok_sql('stop_lon')}) THEN 'bad coordinate' END AS reason
    FROM feed_stops
)"""

STOPS_CTE = f"""{STOPS_VALIDATED_CTE},
stops AS (
    SELECT stop_id, stop_code, stop_name, stop_lat, stop_lon, zone_id
    FROM (SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY line_no) AS rn
          FROM stops_validated WHERE reason IS NULL)
    WHERE rn = 1
)"""

TRIPS_VALIDATED_CTE = f"""
trips_validated AS (
    SELECT line_no,
           {trim_sql('trip_id')} AS trip_id,
           {trim_sql('route_id')} AS route_id,
           {trim_sql('service_id')} AS service_id,
           {trim_sql('shape_id')} AS shape_id,
           CASE WHEN trip_id IS NULL OR route_id IS NULL OR service_id IS NULL OR shape_id IS NULL
                THEN 'missing field' END AS reason
    FROM feed_trips
)"""

TRIPS_CTE = f"""{TRIPS_VALIDATED_CTE},
trips AS (
    SELECT trip_id, route_id, service_id, shape_id
    FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY line_no) AS rn
          FROM trips_validated WHERE reason IS NULL)
    WHERE rn = 1
)"""

LOADED_TRIPS_CTE = f"""{ROUTES_CTE},
{TRIPS_CTE},
loaded_trips AS (
    SELECT * FROM trips WHERE route_id IN (SELECT route_id FROM routes)
)"""

_DAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

CALENDAR_VALIDATED_CTE = f"""
calendar_validated AS (
    SELECT line_no,
           {trim_sql('service_id')} AS service_id,
           {', '.join(f"TRY_CAST({trim_sql(d)} AS INTEGER) AS {d}" for d in _DAYS)},
           {trim_sql('start_date')} AS start_date,
           {trim_sql('end_date')} AS end_date,
           CASE WHEN service_id IS NULL OR start_date IS NULL OR end_date IS NULL
                     OR {' OR '.join(f'{d} IS NULL' for d in _DAYS)} THEN 'missing field'
                WHEN NOT ({' AND '.join(int_ok_sql(d) for d in _DAYS)}) THEN 'bad integer' END AS reason
    FROM feed_calendar
)"""

CLEAN_ROUTES_SQL = f"""WITH {ROUTES_CTE}
SELECT * FROM routes ORDER BY route_id"""

CLEAN_STOPS_SQL = f"""WITH {STOPS_CTE}
SELECT * FROM stops ORDER BY stop_id"""

CLEAN_TRIPS_SQL = f"""WITH {TRIPS_CTE}
SELECT * FROM trips ORDER BY trip_id"""

CLEAN_CALENDAR_SQL = f"""WITH {CALENDAR_VALIDATED_CTE}
SELECT service_id, {', '.join(_DAYS)}, start_date, end_date
FROM (SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY line_no) AS rn
      FROM calendar_validated WHERE reason IS NULL)
WHERE rn = 1
ORDER BY service_id"""

ORPHAN_TRIPS_SQL = f"""WITH {ROUTES_CTE},
{TRIPS_CTE}
SELECT trip_id, route_id FROM trips
WHERE route_id NOT IN (SELECT route_id FROM routes)
ORDER BY trip_id"""
