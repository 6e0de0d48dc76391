"""SQL expressions for cleaning feed text.

Feed values arrive exactly as typed in the CSV: padded with spaces, tabs or
no-break spaces, with signs, decimals and stray words in numeric fields.  These
helpers validate and convert them with built-in JVM expressions only, built as
SQL text over a column name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: ASCII white space (\s), the Unicode space,
# line and paragraph separators (\p{Z}), the information separators
# U+001C..U+001F and NEXT LINE U+0085.  This is the set Python's str.strip()
# removes, which feed producers commonly rely on.
WHITESPACE_CLASS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"

# The same characters one by one, as trimming by them takes a fraction of a pattern's time.
WHITESPACE = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# An integer text after trimming: optional sign, one or more ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# A decimal text after trimming: optional sign, digits with an optional decimal
# point (or a leading point), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Only ASCII digits.
DIGITS_TEXT = r"^[0-9]+$"


def sql_literal(pattern: str) -> str:
    """A SQL string literal holding ``pattern`` exactly (backslashes and quotes escaped)."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_sql(col: str) -> str:
    """SQL text: ``col`` without leading and trailing white space."""
    return f"trim(BOTH '{WHITESPACE}' FROM {col})"


def strip_ws(col: str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.expr(strip_sql(col))


def is_integer_sql(col: str) -> str:
    """SQL text: the trimmed value is an integer text that fits an int."""
    t = strip_sql(col)
    return f"coalesce(rlike({t}, {sql_literal(INTEGER_TEXT)}) AND try_cast({t} AS INT) IS NOT NULL, false)"


def to_int_sql(col: str) -> str:
    """SQL text: the trimmed integer text as an int (NULL when it is not one)."""
    t = strip_sql(col)
    return f"CASE WHEN rlike({t}, {sql_literal(INTEGER_TEXT)}) THEN try_cast({t} AS INT) END"


def coordinate_ok_sql(col: str) -> str:
    """SQL text: NULL, empty, or a decimal number that rounds to an absolute value below 10000."""
    t = strip_sql(col)
    number = f"rlike({t}, {sql_literal(DECIMAL_TEXT)}) AND abs(round(try_cast({t} AS DECIMAL(38,24)), 6)) < 10000"
    return f"({col} IS NULL OR {col} = '' OR coalesce({number}, false))"


def coordinate_sql(col: str) -> str:
    """SQL text: the coordinate rounded half away from zero to ``decimal(10,6)``; NULL when empty."""
    t = strip_sql(col)
    return (
        f"CASE WHEN {col} IS NULL OR {col} = '' THEN NULL "
        f"ELSE try_cast(round(try_cast({t} AS DECIMAL(38,24)), 6) AS DECIMAL(10,6)) END"
    )


def sequence_sql(col: str) -> str:
    """SQL text: a stop sequence, the number when the trimmed text is only ASCII digits, else 0."""
    t = strip_sql(col)
    return f"coalesce(CASE WHEN rlike({t}, {sql_literal(DIGITS_TEXT)}) THEN try_cast({t} AS INT) END, 0)"
