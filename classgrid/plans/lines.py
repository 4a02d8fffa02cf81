"""Line-level queries: parsing, single cleaning rules, splits and validation.

These expose each step the reports are built from as its own query over the
line tables, so a data team can inspect exactly which lines a rule keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgrid.functions.bands import size_band
from classgrid.functions.text import hall_of, has_piece, is_int, piece, room_of, to_int
from classgrid.operators import cleaning as C
from classgrid.session import path_exists, work_path
from classgrid.sources.lines import (
    DEPT_FIELDS,
    SCHEDULE_FIELDS,
    parse_dept_lines as parse_dept,
    parse_schedule_lines as parse_schedule,
)
from classgrid.sources.partitioned import ROW_GROUP_BYTES, open_together
from classgrid.sources.tables import table


def schedule_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw schedule lines of a data folder (column ``value``)."""
    return table(spark, data_dir, "schedule_lines").select("value")


def dept_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw departmental lines of a data folder (column ``value``)."""
    return table(spark, data_dir, "dept_lines").select("value")


def schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed schedule lines of a data folder, with their table columns."""
    return parse_schedule(table(spark, data_dir, "schedule_lines"))


def dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed departmental lines of a data folder, with their table columns."""
    return parse_dept(table(spark, data_dir, "dept_lines"))


def parse_schedule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every schedule line as its field count and the nine named text fields."""
    return schedule(spark, data_dir).select("line_id", "n_fields", *SCHEDULE_FIELDS)


def parse_dept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every departmental line as its field count and the eleven named text fields."""
    return dept(spark, data_dir).select("line_id", "n_fields", *DEPT_FIELDS)


def keep_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with 7 to 9 fields, the limit of the daily and seasonal reports."""
    return C.filter_field_count(schedule(spark, data_dir), 7, 9).select("line_id", "n_fields")


def drop_placeholder_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose location, days and time slot are no placeholders (seasonal profile's prefixes)."""
    return C.drop_placeholders(schedule(spark, data_dir)).select("line_id", "location", "days", "time_slot")


def require_room_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose location names a real room, split into hall and room."""
    kept = C.require_room(schedule(spark, data_dir))
    return kept.select("line_id", hall_of("location").alias("hall"), room_of("location").alias("room"))


def require_int_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with 9 fields whose enrollment and capacity both parse as integers."""
    parsed = schedule(spark, data_dir).where(F.col("n_fields") >= 9)
    return C.require_ints(parsed, ("enrolled", "capacity")).select("line_id", "enrolled", "capacity")


def _enrollment_lines(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    parsed = schedule(spark, data_dir).where((F.col("n_fields") >= 8) & is_int("enrolled"))
    return C.filter_enrollment(parsed, rule).select("line_id", to_int("enrolled").alias("enrolled"))


def nonzero_enrollment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a parsed enrollment other than zero; negatives stay."""
    return _enrollment_lines(spark, data_dir, "nonzero")


def nonnegative_enrollment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a parsed enrollment of zero or more."""
    return _enrollment_lines(spark, data_dir, "nonnegative")


def split_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's location as hall and room (first two pieces, trimmed)."""
    parsed = schedule(spark, data_dir).where((F.col("n_fields") >= 3) & has_piece("location", 1))
    return parsed.select("line_id", hall_of("location").alias("hall"), room_of("location").alias("room"))


def split_semesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's semester as season and year (first two pieces, as written)."""
    parsed = schedule(spark, data_dir).where((F.col("n_fields") >= 2) & has_piece("semester", 1))
    return parsed.select("line_id", piece("semester", 0).alias("season"), piece("semester", 1).alias("year"))


def size_band_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines accepted by the yearly profile with their class-size band."""
    kept = C.accept(schedule(spark, data_dir), C.P5)
    e = to_int("enrolled")
    return kept.select("line_id", e.alias("enrolled"), size_band(e).alias("band"))


def schedule_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (schedule line, profile) the profile rejects, with the first failed rule."""
    return C.rejections(schedule(spark, data_dir), C.SCHEDULE_PROFILES)


def dept_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every departmental line the department profile rejects, with the first failed rule."""
    return C.rejections(dept(spark, data_dir), C.DEPT_PROFILES)


def quarantine_schedule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits the schedule lines into rejected and accepted ones; returns the rejected as stored.

    One row per rejected (line, profile) with the first failed rule.
    """
    path = work_path(spark, "quarantine")
    run_quarantine(table(spark, data_dir, "schedule_lines"), path, "schedule")
    return read_quarantine(spark, path).select("line_id", "profile", "reason")


def quarantine_dept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits the departmental lines into rejected and accepted ones; returns the rejected as stored."""
    path = work_path(spark, "dept-quarantine")
    run_quarantine(table(spark, data_dir, "dept_lines"), path, "dept")
    return read_quarantine(spark, path, layout="dept").select("line_id", "profile", "reason")


def line_outcomes(lines: DataFrame, layout: str = "schedule") -> DataFrame:
    """Every line under every profile: its fields, ``profile``, the first failed rule as ``reason``, and ``outcome``."""
    if layout == "schedule":
        parsed, profiles, fields = parse_schedule(lines), C.SCHEDULE_PROFILES, SCHEDULE_FIELDS
    elif layout == "dept":
        parsed, profiles, fields = parse_dept(lines), C.DEPT_PROFILES, DEPT_FIELDS
    else:
        raise ValueError(f"layout must be 'schedule' or 'dept', not {layout!r}")
    keep = [c for c in parsed.columns if c in ("line_id", "file_name", "arrived_at")] + ["n_fields", *fields]
    judged = C.with_reasons(parsed.select(*keep), profiles)
    verdicts = F.array(
        *[F.struct(F.lit(p.name).alias("profile"), F.col(f"reason_{p.name}").alias("reason")) for p in profiles]
    )
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    return judged.select(*keep, F.inline(verdicts)).withColumn("outcome", outcome)


def run_quarantine(lines: DataFrame, path: str, layout: str = "schedule") -> None:
    """Judge delivered lines under every profile and store them under ``path``; fails if it exists.

    The folder ``outcome=rejected`` holds every rejected (line, profile) with
    its reason, and ``outcome=accepted`` the accepted ones, each partitioned by
    ``profile`` and with the line's parsed fields. Lines are read, parsed and
    judged once, and written by one job.
    """
    writer = line_outcomes(lines, layout).write.mode("errorifexists").option("parquet.block.size", ROW_GROUP_BYTES)
    with open_together(lines.sparkSession):
        writer.partitionBy("outcome", "profile").parquet(path)


def read_quarantine(spark: SparkSession, path: str, outcome: str = "rejected", layout: str = "schedule") -> DataFrame:
    """The ``rejected`` or ``accepted`` lines that :func:`run_quarantine` or its streaming job stored; none if there were no lines."""
    fields = ", ".join(f"{x} string" for x in (SCHEDULE_FIELDS if layout == "schedule" else DEPT_FIELDS))
    schema = f"line_id long, file_name string, arrived_at timestamp, n_fields int, {fields}, reason string, outcome string, profile string"
    if not path_exists(spark, path):  # a job that never saw a line
        return spark.createDataFrame([], schema).drop("outcome")
    return spark.read.schema(schema).parquet(path).where(F.col("outcome") == outcome).drop("outcome")


def bad_enrollment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment texts that are not integers, with how many lines carry each."""
    parsed = schedule(spark, data_dir).where((F.col("n_fields") >= 8) & ~is_int("enrolled"))
    return parsed.groupBy("enrolled").agg(F.count(F.lit(1)).alias("n_lines"))


def over_capacity_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the hall profile whose enrollment exceeds the capacity on the same line."""
    kept = C.accept(schedule(spark, data_dir), C.P3)
    e, cap = to_int("enrolled"), to_int("capacity")
    return kept.where(e > cap).select(
        "line_id", "semester", "location", "course_name", e.alias("enrolled"), cap.alias("capacity")
    )


def rooms_with_min_sections(spark: SparkSession, data_dir: str, min_lines: int = 10) -> DataFrame:
    """Rooms with at least ten hall-profile lines over all semesters."""
    kept = C.accept(schedule(spark, data_dir), C.P3)
    counts = kept.groupBy(hall_of("location").alias("hall"), room_of("location").alias("room")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    return C.min_support(counts, "n_lines", min_lines)
