"""The five schedule reports, from raw lines to typed rows or a written report folder.

Each report has three entry points:

* a builder taking a DataFrame of raw lines (column ``value``) and returning
  the report rows, so it composes with any source;
* a query ``(spark, data_dir)`` over the line tables of a data folder;
* a job ``run_*`` from an input folder of text exports to a report folder,
  which fails if the report folder exists.

Reports:

* daily room usage: per semester and weekday, the least and most used rooms
  and the average usage (profile P1, distinct sections, meetings per day);
* seasonal slot usage: per season summed over years, the least and most used
  time slots (profile P2);
* hall utilization: per hall, the least and most filled rooms relative to
  each room's peak enrollment (profile P3, rooms with 10 lines or more);
* department size: per department, the share of sections in each size band,
  one band per distinct share (profile P4 over the departmental layout);
* yearly size: per calendar year, the share of sections in each size band
  (profile P5).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classgrid.operators.aggregates import (
    band_shares,
    collapse_ties,
    distinct_sections,
    extremes_summary,
    room_day_usage,
    room_utilization,
    season_slot_usage,
    slot_usage,
)
from classgrid.operators.cleaning import P1, P2, P3, P4, P5, accept
from classgrid.operators.transforms import (
    meetings,
    parse_enrolled,
    size_bands,
    split_location,
    split_semester,
)
from classgrid.sources.lines import parse_dept_lines, parse_schedule_lines, read_text_lines
from classgrid.sources.reports import write_report
from classgrid.sources.tables import table

SUMMARY_COLUMNS = ("min_value", "min_label", "max_value", "max_label", "avg_value")


def _schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "schedule_lines").select("value")


def _dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "dept_lines").select("value")


# -- daily room usage ---------------------------------------------------------


def daily_usage_from_sections(sections: DataFrame, avg_over: str = "distinct") -> DataFrame:
    """The daily report from distinct sections accepted under P1."""
    usage = room_day_usage(meetings(sections))
    return extremes_summary(usage, ("semester", "day"), "meetings", "location", avg_over)


def build_daily_room_usage(lines: DataFrame, avg_over: str = "distinct") -> DataFrame:
    """Per (semester, day): least and most used rooms and the average room usage.

    Usage of a room on a day is the number of meetings of distinct sections
    there, so re-sent lines, revisions and cross-listed numbers count once.
    """
    sections = distinct_sections(accept(parse_schedule_lines(lines), P1))
    return daily_usage_from_sections(sections, avg_over)


def daily_room_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily room usage, averaging the distinct usage values of each (semester, day)."""
    return build_daily_room_usage(_schedule(spark, data_dir))


def daily_room_usage_report_row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily room usage with the ordinary mean over the rooms of each (semester, day)."""
    return build_daily_room_usage(_schedule(spark, data_dir), avg_over="rows")


def run_daily_room_usage_report(
    spark: SparkSession, input_path: str, output_path: str, avg_over: str = "distinct"
) -> None:
    """Text exports in ``input_path`` to the daily report folder ``output_path``."""
    write_report(build_daily_room_usage(read_text_lines(spark, input_path), avg_over), output_path, "daily")


# -- seasonal slot usage ------------------------------------------------------


def seasonal_usage_from_sections(sections: DataFrame, avg_over: str = "distinct") -> DataFrame:
    """The seasonal report from distinct sections accepted under P2."""
    seasons = season_slot_usage(slot_usage(meetings(sections)))
    return extremes_summary(seasons, ("season",), "meetings", "time_slot", avg_over)


def build_seasonal_slot_usage(lines: DataFrame, avg_over: str = "distinct") -> DataFrame:
    """Per season, summed over all years: least and most used time slots and average usage."""
    sections = distinct_sections(accept(parse_schedule_lines(lines), P2))
    return seasonal_usage_from_sections(sections, avg_over)


def seasonal_slot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal slot usage, averaging the distinct usage values of each season."""
    return build_seasonal_slot_usage(_schedule(spark, data_dir))


def seasonal_slot_report_row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal slot usage with the ordinary mean over the time slots of each season."""
    return build_seasonal_slot_usage(_schedule(spark, data_dir), avg_over="rows")


def run_seasonal_slot_report(
    spark: SparkSession, input_path: str, output_path: str, avg_over: str = "distinct"
) -> None:
    """Text exports in ``input_path`` to the seasonal report folder ``output_path``."""
    write_report(build_seasonal_slot_usage(read_text_lines(spark, input_path), avg_over), output_path, "seasonal")


# -- hall utilization ---------------------------------------------------------


def p3_room_lines(lines: DataFrame) -> DataFrame:
    """Lines accepted under P3 with ``hall``, ``room`` and integer ``enrolled``."""
    return parse_enrolled(split_location(accept(parse_schedule_lines(lines), P3)))


def hall_utilization_from_rooms(rooms: DataFrame, avg_over: str = "distinct") -> DataFrame:
    """The hall report from per-room utilization rows."""
    return extremes_summary(rooms, ("hall",), "utilization", "room", avg_over)


def build_hall_utilization(lines: DataFrame, avg_over: str = "distinct", min_lines: int = 10) -> DataFrame:
    """Per hall: least and most filled rooms and the average fill.

    A room's fill is its mean enrollment relative to its own peak enrollment
    over all semesters; rooms with fewer than ``min_lines`` lines are left out.
    """
    rooms = room_utilization(p3_room_lines(lines), min_lines)
    return hall_utilization_from_rooms(rooms, avg_over)


def hall_utilization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hall utilization, averaging the distinct utilization values of each hall."""
    return build_hall_utilization(_schedule(spark, data_dir))


def hall_utilization_report_row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hall utilization with the ordinary mean over the rooms of each hall."""
    return build_hall_utilization(_schedule(spark, data_dir), avg_over="rows")


def run_hall_utilization_report(
    spark: SparkSession, input_path: str, output_path: str, avg_over: str = "distinct"
) -> None:
    """Text exports in ``input_path`` to the hall report folder ``output_path``."""
    write_report(build_hall_utilization(read_text_lines(spark, input_path), avg_over), output_path, "hall")


# -- department size ----------------------------------------------------------


def p4_band_lines(lines: DataFrame, zero: str = "top") -> DataFrame:
    """Departmental lines accepted under P4 with integer ``enrolled`` and ``band``."""
    return size_bands(parse_enrolled(accept(parse_dept_lines(lines), P4)), zero=zero)


def department_size_from_shares(shares: DataFrame, ties: str = "one") -> DataFrame:
    """Department rows from band shares; ``ties='one'`` keeps one band per distinct share."""
    if ties == "one":
        return collapse_ties(shares, ("department",), "pct", "band").select("department", "pct", "band")
    if ties == "all":
        return shares.select("department", "pct", "band")
    raise ValueError(f"ties must be 'one' or 'all', not {ties!r}")


def build_department_size(lines: DataFrame, zero: str = "top", ties: str = "one") -> DataFrame:
    """Per department, the share of sections in each size band.

    ``pct = c * 100 div t`` for a band holding ``c`` of the department's ``t``
    lines. With ``ties='one'`` bands of equal share collapse to one row with
    the smallest band label (the report's default); ``ties='all'``
    keeps every band. ``zero='lowest'`` moves empty sections from the top
    band to the lowest.
    """
    shares = band_shares(p4_band_lines(lines, zero), ("department",))
    return department_size_from_shares(shares, ties)


def department_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department size shares, one band per distinct share."""
    return build_department_size(_dept(spark, data_dir))


def department_size_report_all_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department size shares keeping every band, tied shares included."""
    return build_department_size(_dept(spark, data_dir), ties="all")


def department_size_report_zero_lowest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department size shares with empty sections in the lowest band."""
    return build_department_size(_dept(spark, data_dir), zero="lowest")


def run_department_size_report(
    spark: SparkSession, input_path: str, output_path: str, zero: str = "top", ties: str = "one"
) -> None:
    """Departmental text exports in ``input_path`` to the department report folder."""
    write_report(
        build_department_size(read_text_lines(spark, input_path), zero, ties), output_path, "department"
    )


# -- yearly size --------------------------------------------------------------


def p5_band_lines(lines: DataFrame, zero: str = "top") -> DataFrame:
    """Lines accepted under P5 with ``season``, ``year``, integer ``enrolled`` and ``band``."""
    return size_bands(parse_enrolled(split_semester(accept(parse_schedule_lines(lines), P5))), zero=zero)


def build_yearly_size(lines: DataFrame, zero: str = "top") -> DataFrame:
    """Per calendar year of the semester, the share of sections in each size band; ties kept."""
    return band_shares(p5_band_lines(lines, zero), ("year",)).select("year", "band", "pct")


def yearly_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly size shares."""
    return build_yearly_size(_schedule(spark, data_dir))


def yearly_size_report_zero_lowest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly size shares with empty sections in the lowest band."""
    return build_yearly_size(_schedule(spark, data_dir), zero="lowest")


def run_yearly_size_report(spark: SparkSession, input_path: str, output_path: str, zero: str = "top") -> None:
    """Text exports in ``input_path`` to the yearly report folder ``output_path``."""
    write_report(build_yearly_size(read_text_lines(spark, input_path), zero), output_path, "yearly")
