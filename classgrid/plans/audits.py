"""Delivery audits: repeated lines, per-file acceptance and late files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classgrid.operators.cleaning import P1, P2, P3, P5, accept, accepted, with_rule_inputs
from classgrid.session import utc_date
from classgrid.sources.lines import line_text, parse_schedule_lines
from classgrid.sources.tables import table


def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts delivered two or more times: how often, in how many files, over which span.

    Texts compare byte for byte after dropping one trailing carriage return.
    The first grouping is per (text, file), so even a text that fills a third
    of all lines (a blank line, a header) is pre-counted inside each task and
    the second grouping only sees one row per file holding it.
    """
    lines = table(spark, data_dir, "schedule_lines").select(
        line_text("value").alias("value"), "file_name", "arrived_at"
    )
    per_file = lines.groupBy("value", "file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("arrived_at").alias("first_arrived"),
        F.max("arrived_at").alias("last_arrived"),
    )
    per_text = per_file.groupBy("value").agg(
        F.sum("n").alias("n_lines"),
        F.count(F.lit(1)).alias("n_files"),
        F.min("first_arrived").alias("first_arrived"),
        F.max("last_arrived").alias("last_arrived"),
    )
    return per_text.where(F.col("n_lines") >= 2)


def file_semester_id(file_name: Column) -> Column:
    """The path piece between the first and second ``/`` of a delivered file's name."""
    return F.get(F.split(file_name, "/", -1), 1)


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: its lines, how many each profile accepts, carriage returns, arrival."""
    raw = table(spark, data_dir, "schedule_lines").withColumn("has_cr", F.col("value").endswith("\r"))
    return with_rule_inputs(parse_schedule_lines(raw)).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(accepted(p)).alias(f"n_{p.name.lower()}") for p in (P1, P2, P3, P5)],
        F.count_if(F.col("has_cr")).alias("n_cr"),
        F.min("arrived_at").alias("arrived_at"),
    ).select(
        "file_name",
        file_semester_id(F.col("file_name")).alias("semester_id"),
        "n_lines",
        "n_p1",
        "n_p2",
        "n_p3",
        "n_p5",
        "n_cr",
        "arrived_at",
    )


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered after their term's last day of classes, with how many days late.

    Lines are reduced to one row per file before the join, and the term
    calendar is a small table that Spark's planner broadcasts after checking
    its size.
    """
    files = (
        table(spark, data_dir, "schedule_lines")
        .groupBy("file_name")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .withColumn("semester_id", file_semester_id(F.col("file_name")))
    )
    terms = table(spark, data_dir, "terms").select("semester_id", "ends_on")
    joined = files.join(terms, "semester_id")
    late = joined.withColumn("days_late", F.datediff(utc_date(F.col("arrived_at")), F.col("ends_on")))
    return late.where(F.col("days_late") > 0).select("file_name", "semester_id", "arrived_at", "days_late")


def term_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term, yearly-profile lines delivered by the term's last day of classes and after it.

    A line is on time when the UTC date of its arrival is on or before its
    term's ``ends_on``; lines whose semester id is not in the calendar are
    left out. Lines are counted per (term, arrival date) before they meet
    the small calendar table.
    """
    kept = accept(parse_schedule_lines(table(spark, data_dir, "schedule_lines")), P5)
    per_day = kept.groupBy("semester_id", utc_date(F.col("arrived_at")).alias("arrived_on")).agg(
        F.count(F.lit(1)).alias("n")
    )
    terms = table(spark, data_dir, "terms").select("semester_id", "ends_on")
    on_time = F.col("arrived_on") <= F.col("ends_on")
    return per_day.join(terms, "semester_id").groupBy("semester_id").agg(
        F.sum(F.when(on_time, F.col("n")).otherwise(0)).alias("n_on_time"),
        F.sum(F.when(~on_time, F.col("n")).otherwise(0)).alias("n_late"),
    )
