"""All five reports as stored text lines, from one read of each input table.

The four schedule reports start from different cleaning profiles and
groupings, but each first step is an aggregation over lines: distinct
sections (daily and seasonal reports), per-room sums (hall report) and
per-year band counts (yearly report). One pass tags every line with the
first-step keys of the reports that accept it, and one aggregation reduces
them all together. That reduced table is far smaller than the lines; it is
checkpointed to the shared checkpoint folder, and every report continues
from it, so the raw lines are scanned and parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgrid.functions.bands import size_band
from classgrid.functions.text import hall_of, piece
from classgrid.operators.aggregates import band_shares, utilization_of
from classgrid.operators.cleaning import P1, P2, P3, P5, accepted, with_rule_inputs
from classgrid.operators.transforms import SECTION_KEYS
from classgrid.plans.lines import dept_raw, schedule_raw
from classgrid.plans.reports import (
    build_department_size,
    build_yearly_size,
    daily_usage_from_sections,
    hall_utilization_from_rooms,
    seasonal_usage_from_sections,
)
from classgrid.session import bounded_tasks, checkpoint_root, path_exists, work_path
from classgrid.sources.lines import parse_schedule_lines, read_text_lines
from classgrid.sources.reports import read_report, report_lines, write_report

# Report name and stored layout of each report, in the order they are listed.
REPORTS = (
    ("daily_room_usage_report", "daily"),
    ("seasonal_slot_report", "seasonal"),
    ("hall_utilization_report", "hall"),
    ("department_size_report", "department"),
    ("yearly_size_report", "yearly"),
)

_KEYS = ("k1", "k2", "k3", "k4", "k5")


def first_stage(lines: DataFrame) -> DataFrame:
    """One aggregation holding the first step of the four schedule reports.

    ``kind`` is ``section`` (keys ``k1..k5``: the section; ``n_a1`` and
    ``n_a2``: lines the daily and the seasonal profile accept), ``room``
    (keys: hall, room; ``n_a1``, ``enrolled_sum`` and ``enrolled_peak`` over
    hall-profile lines) or ``year`` (keys: year, band; ``n_a1`` lines under
    the yearly profile).
    """
    parsed = with_rule_inputs(parse_schedule_lines(lines.select("value")))
    enrolled = F.col("_enrolled")
    none = F.lit(None).cast("string")
    no_int = F.lit(None).cast("int")
    section = F.struct(
        F.lit("section").alias("kind"),
        *[F.col(k).alias(a) for k, a in zip(SECTION_KEYS, _KEYS)],
        accepted(P1).alias("a1"),
        accepted(P2).alias("a2"),
        no_int.alias("enrolled"),
    )
    room = F.struct(
        F.lit("room").alias("kind"),
        hall_of("location").alias("k1"),
        F.col("_room").alias("k2"),
        none.alias("k3"),
        none.alias("k4"),
        none.alias("k5"),
        accepted(P3).alias("a1"),
        F.lit(False).alias("a2"),
        enrolled.alias("enrolled"),
    )
    year = F.struct(
        F.lit("year").alias("kind"),
        piece("semester", 1).alias("k1"),
        size_band(enrolled).alias("k2"),
        none.alias("k3"),
        none.alias("k4"),
        none.alias("k5"),
        accepted(P5).alias("a1"),
        F.lit(False).alias("a2"),
        no_int.alias("enrolled"),
    )
    tagged = parsed.select(F.inline(F.array(section, room, year))).where(F.col("a1") | F.col("a2"))
    return tagged.groupBy("kind", *_KEYS).agg(
        F.count_if("a1").alias("n_a1"),
        F.count_if("a2").alias("n_a2"),
        F.sum("enrolled").cast("bigint").alias("enrolled_sum"),
        F.max("enrolled").alias("enrolled_peak"),
    )


def schedule_reports(stage: DataFrame) -> dict[str, DataFrame]:
    """The four schedule reports from :func:`first_stage`."""
    sections = stage.where(F.col("kind") == "section").select(
        *[F.col(a).alias(k) for a, k in zip(_KEYS, SECTION_KEYS)], "n_a1", "n_a2"
    )
    rooms = stage.where(F.col("kind") == "room").select(
        F.col("k1").alias("hall"),
        F.col("k2").alias("room"),
        F.col("n_a1").alias("n_lines"),
        "enrolled_sum",
        "enrolled_peak",
    )
    years = stage.where(F.col("kind") == "year").select(
        F.col("k1").alias("year"), F.col("k2").alias("band"), F.col("n_a1").alias("n")
    )
    return {
        "daily_room_usage_report": daily_usage_from_sections(sections.where(F.col("n_a1") > 0)),
        "seasonal_slot_report": seasonal_usage_from_sections(sections.where(F.col("n_a2") > 0)),
        "hall_utilization_report": hall_utilization_from_rooms(utilization_of(rooms)),
        "yearly_size_report": band_shares(years, ("year",), weight="n").select("year", "band", "pct"),
    }


def all_reports(spark: SparkSession, schedule_lines: DataFrame, dept_lines: DataFrame) -> dict[str, DataFrame]:
    """The five reports; the schedule lines are read once, through a checkpointed first stage."""
    checkpoint_root(spark)
    with bounded_tasks(schedule_lines):
        stage = first_stage(schedule_lines).checkpoint(eager=True)
    out = schedule_reports(stage)
    out["department_size_report"] = build_department_size(dept_lines)
    return out


def report_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the five report folders from the data folder's line tables, then returns their lines.

    ``report`` names the report and ``line`` is a stored text line, exactly as
    the report folder holds it.
    """
    out = work_path(spark, "reports")
    write_reports(spark, schedule_raw(spark, data_dir), dept_raw(spark, data_dir), out)
    return read_report_folders(spark, out)


def read_report_folders(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lines of the five report folders under ``output_dir``, tagged with the report name."""
    parts = [
        spark.read.text(f"{output_dir.rstrip('/')}/{name}", lineSep="\n").select(F.lit(name).alias("report"), F.col("value").alias("line"))
        for name, _ in REPORTS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_reports(spark: SparkSession, schedule_lines: DataFrame, dept_lines: DataFrame, output_dir: str) -> None:
    """Write the five report folders under ``output_dir``; fails before writing if any exists."""
    targets = [f"{output_dir.rstrip('/')}/{name}" for name, _ in REPORTS]
    existing = [t for t in targets if path_exists(spark, t)]
    if existing:
        raise FileExistsError(f"report folders exist: {existing}")
    reports = all_reports(spark, schedule_lines, dept_lines)
    for (name, layout), target in zip(REPORTS, targets):
        write_report(reports[name], target, layout)


def run_reports(spark: SparkSession, schedule_input: str, dept_input: str, output_dir: str) -> None:
    """Write the five report folders under ``output_dir`` from folders of text exports.

    Each report goes to ``<output_dir>/<report name>``; if any of those
    folders exists the job fails before writing anything.
    """
    write_reports(spark, read_text_lines(spark, schedule_input), read_text_lines(spark, dept_input), output_dir)


def read_yearly_size_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the yearly size report folder, then reads it back into typed rows."""
    path = work_path(spark, "yearly-size-report")
    write_report(build_yearly_size(schedule_raw(spark, data_dir)), path, "yearly")
    return read_report(spark, path, "yearly")
