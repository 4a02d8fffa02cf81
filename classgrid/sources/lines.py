"""Readers for raw schedule exports.

Registrar exports are comma-separated lines with no quoting and no header
handling. Their schema is positional: a field is known only by its index.
The readers split each line once and name the positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Field names of the 9-field schedule export, in file order.
SCHEDULE_FIELDS = (
    "semester_id",
    "semester",
    "location",
    "days",
    "time_slot",
    "course_num",
    "course_name",
    "enrolled",
    "capacity",
)

# Field names of the 11-field departmental export, in file order.
DEPT_FIELDS = (
    "semester_id",
    "semester",
    "course_num",
    "course_name",
    "department",
    "location",
    "days",
    "time_slot",
    "method",
    "enrolled",
    "capacity",
)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one ``value`` row per line, plus the file each came from.

    A newline, a carriage return or both together end a line, so files of any
    system need no special reader.
    """
    return spark.read.text(path).select("value", F.input_file_name().alias("file_name"))


def line_text(value: Column | str = "value") -> Column:
    """The line without one trailing carriage return."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.endswith("\r"), F.substr(v, F.lit(1), F.length(v) - 1)).otherwise(v)


def split_fields(value: Column | str = "value") -> Column:
    """Fields of a line: split at every comma, trailing empty fields dropped.

    A line of nothing but commas has no fields; an empty line has one, an
    empty text.
    """
    text = line_text(value)
    kept = F.rtrim(text, F.lit(","))
    only_commas = text.startswith(",") & (kept == "")
    return F.when(only_commas, F.array().cast("array<string>")).otherwise(F.split(kept, ",", -1))


def parse_lines(lines: DataFrame, layout: tuple[str, ...]) -> DataFrame:
    """Name the first ``len(layout)`` fields of every line and count its fields.

    Positions beyond the line's field count are null. Columns other than
    ``value`` pass through unchanged.

    The split runs inside a one-element ``explode``. Filters on the parsed
    fields cannot be pushed below a generator, so the optimizer cannot copy
    the split expression into each predicate: each line is split once.
    """
    passthrough = [c for c in lines.columns if c != "value"]
    staged = lines.select(*passthrough, F.explode(F.array(split_fields("value"))).alias("_fields"))
    fields = F.col("_fields")
    named = [F.get(fields, i).alias(name) for i, name in enumerate(layout)]
    return staged.select(*passthrough, F.size(fields).alias("n_fields"), *named)


def parse_schedule_lines(lines: DataFrame) -> DataFrame:
    """Raw 9-field schedule lines as named text fields and ``n_fields``."""
    return parse_lines(lines, SCHEDULE_FIELDS)


def parse_dept_lines(lines: DataFrame) -> DataFrame:
    """Raw 11-field departmental lines as named text fields and ``n_fields``."""
    return parse_lines(lines, DEPT_FIELDS)


def read_schedule(spark: SparkSession, path: str) -> DataFrame:
    """A file or folder of 9-field schedule exports, parsed (``n_fields`` and the named fields)."""
    return parse_schedule_lines(read_text_lines(spark, path))


def read_dept_schedule(spark: SparkSession, path: str) -> DataFrame:
    """A file or folder of 11-field departmental exports, parsed."""
    return parse_dept_lines(read_text_lines(spark, path))
