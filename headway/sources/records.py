"""Reading headered CSV files as text fields, also where a record spans several lines.

A line belongs to a quoted field that began earlier if the lines before it hold an odd number of
quotes.  Only lines with an odd number open or close such a field, so these are numbered
within the file (each part of a file on its own, then shifted by what the parts before it
hold) and paired.  Lines between the two of a pair make one record; all others are records
by themselves and are never shuffled.  No task reads a whole file.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A quoted part of a record, removed before its field separators are counted.  A doubled quote ends one part and begins
# the next, so no repeated group is needed, which would exhaust the stack on long fields.
_QUOTED = r'"[^"]*"'
_N_QUOTES = "length(value) - length(replace(value, '\"', ''))"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can read."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def modified_at(spark: SparkSession, path: str) -> int:
    """When a file or folder last changed, in milliseconds."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where).getModificationTime()


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, part, line, line_no, odds, value`` for every line of the files at ``path``.

    ``line`` counts from 1 in the file, ``line_no`` over all files in order of their names;
    ``odds`` is how many lines with an odd number of quotes the parts of the file before this one hold.
    """
    tagged = spark.read.text(path, lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"),
    )
    parts = tagged.groupBy("file", "part").agg(
        F.count("*").alias("n"), F.min("row").alias("from"), F.expr(f"count_if(({_N_QUOTES}) % 2 = 1)").alias("n_odd")
    )
    # One row for each part of a file.
    every, in_file = Window.orderBy("file", "part"), Window.partitionBy("file").orderBy("part")
    shifts = parts.select(
        "file",
        "part",
        (F.sum("n").over(in_file) - F.col("n") - F.col("from") + 1).alias("to_line"),
        (F.sum("n").over(every) - F.col("n") - F.col("from") + 1).alias("to_line_no"),
        (F.sum("n_odd").over(in_file) - F.col("n_odd")).alias("odds"),
    )
    numbered = tagged.join(shifts, ["file", "part"])
    return numbered.select("file", "part", (F.col("row") + F.col("to_line")).alias("line"), (F.col("row") + F.col("to_line_no")).alias("line_no"), "odds", "value")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, line, line_no, record`` for every record of the CSV files at ``path``, headers included.

    A record's number is that of its first line.  Blank lines are no records.  A quote that is
    never closed does not swallow the lines after it: its line stays a record by itself.
    """
    lines = _lines(spark, path)
    in_part = Window.partitionBy("file", "part").orderBy("line")
    odd = lines.where(f"({_N_QUOTES}) % 2 = 1").withColumn("pair", F.floor((F.col("odds") + F.row_number().over(in_part) - 1) / 2))
    spans = odd.groupBy("file", "pair").agg(F.min("line").alias("first"), F.max("line").alias("last")).where("first < last")
    # Only a carriage return outside quotes ends a line.
    record = F.regexp_replace("value", r"\r\z", "").alias("record")
    if spans.isEmpty():
        return lines.select("file", "line", "line_no", record).where("record <> ''")
    inside = spans.select("file", "first", F.explode(F.sequence("first", "last")).alias("line"))
    placed = lines.join(inside, ["file", "line"], "left")
    pieces = F.sort_array(F.collect_list(F.struct("line", "value")))
    long = placed.where("first IS NOT NULL").groupBy("file", F.col("first").alias("line")).agg(
        F.min("line_no").alias("line_no"), F.array_join(F.transform(pieces, lambda p: p["value"]), "\n").alias("value")
    )
    short = placed.where("first IS NULL").select("file", "line", "line_no", "value")
    return short.unionByName(long).select("file", "line", "line_no", record).where("record <> ''")


def read_csv_fields(spark: SparkSession, path: str, columns: Sequence[str], required: Sequence[str] = (), absent: dict | None = None) -> DataFrame:
    """``line_no`` (as ``_line``) and the named ``columns`` of headered CSV files, as text.

    Columns are found by name in each file's own header, in any order; a byte-order mark is dropped.  Fields come back
    character for character: one that is present but empty is '', one that a short record lacks is NULL.
    A column that a header lacks takes its value in ``absent``, unless it is ``required``.
    """
    records = read_records(spark, path)
    first = records.where("line = 1").select("file", F.regexp_replace("record", "^﻿", "").alias("header"))
    # Files of a folder mostly share one header.
    headers = [r[0] for r in first.select("header").distinct().collect()]
    names = {h: [n.strip() for n in next(csv.reader([h]))] for h in headers}
    for header, found in names.items():
        missing = [c for c in required if c not in found]
        if missing:
            raise ValueError(f"{path} lacks required columns {missing} in the header {header!r}")
    width = max(map(len, names.values()), default=1)
    body = records.where("line > 1")
    if len(headers) > 1:
        body = body.join(first, "file")
    schema = ", ".join(f"f{i} STRING" for i in range(width))
    parsed = body.select(
        F.col("line_no").alias("_line"),
        *(["header"] if len(headers) > 1 else []),
        F.from_csv("record", schema, {"escape": '"', "mode": "PERMISSIVE", "multiLine": "true"}).alias("fields"),
        F.size(F.split(F.regexp_replace("record", _QUOTED, ""), ",", -1)).alias("n"),
    )
    out = []
    for column in columns:
        value = F.lit((absent or {}).get(column)).cast("string")
        for header, found in names.items():
            if column in found:
                i = found.index(column)
                field = F.when(F.col("n") > i, F.coalesce(F.col(f"fields.f{i}"), F.lit("")))
                value = field if len(names) == 1 else F.when(F.col("header") == header, field).otherwise(value)
        out.append(value.alias(column))
    return parsed.select("_line", *out)
