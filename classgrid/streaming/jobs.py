"""Streaming jobs over schedule files as they are delivered.

Each job reads a landing folder of line files (the columns of the line
table: ``line_id, file_name, line_no, value, arrived_at``) with Structured
Streaming. The checkpoint folder records which files each micro-batch
took and holds the job's state, so a stopped job restarts where it left
off; every sink is idempotent, so a replayed batch changes nothing.

Jobs run until stopped, or with ``trigger='available_now'`` until every
delivered file is processed, which makes a scheduled incremental run.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classgrid.functions.days import day_letters
from classgrid.operators.aggregates import band_histogram, extremes_summary
from classgrid.operators.cleaning import P1, P5, accept
from classgrid.operators.transforms import SECTION_KEYS
from classgrid.plans.lines import line_outcomes
from classgrid.plans.reports import p5_band_lines
from classgrid.plans.sections import merge_latest, read_latest, section_versions
from classgrid.sources.maintained import read_maintained
from classgrid.session import utc_date
from classgrid.sources.lines import parse_schedule_lines
from classgrid.sources.reports import report_lines
from classgrid.streaming.tables import replace_rows, write_batch

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, value string, arrived_at timestamp"


def line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered line files (parquet) in ``source_dir`` as a stream, oldest files first."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start(
    stream: DataFrame,
    checkpoint_dir: str,
    sink,
    output_mode: str,
    trigger: str,
    name: str,
) -> StreamingQuery:
    """Run ``sink`` on every micro-batch of ``stream``, until stopped or, with ``available_now``, until all files are read."""
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink)
    )
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Let queries that start here keep their state in RocksDB instead of the executors' memory.

    A query takes the settings along when it starts. One that restarts from a
    checkpoint keeps the kind of state it began with.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# -- meetings per semester, day and room --------------------------------------


def room_day_usage_updates(lines: DataFrame) -> DataFrame:
    """Streaming meetings per (semester, day, location) over distinct sections.

    Sections are deduplicated in the checkpointed state without a watermark:
    a section counts once however late a copy of it arrives, and a late file
    of an old semester still updates that semester.
    """
    sections = accept(parse_schedule_lines(lines.select("value")), P1).select(*SECTION_KEYS)
    distinct = sections.dropDuplicates(list(SECTION_KEYS))
    meetings = distinct.select("semester", "location", F.explode(day_letters("days")).alias("day"))
    return meetings.groupBy("semester", "day", "location").agg(F.count(F.lit(1)).alias("meetings"))


def start_room_day_usage(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_dir: str,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the meetings table at ``table_path`` (partitioned by semester) as files arrive.

    The state holds every distinct section, so it is kept on disk and each
    batch saves only what it changed.
    """
    updates = room_day_usage_updates(line_stream(spark, source_dir, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_rows(table_path, batch, ("semester", "day", "location"), "semester")

    with state_on_disk(spark):
        return start(updates, checkpoint_dir, publish, "update", trigger, "room_day_usage")


# -- section counts per year and size band ------------------------------------


def year_band_updates(lines: DataFrame) -> DataFrame:
    """Streaming line counts per (year, band) under the yearly profile; every repeat counts."""
    return band_histogram(p5_band_lines(lines.select("value")), ("year",))


def start_year_band_counts(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_dir: str,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain per-(year, band) line counts at ``table_path`` as files arrive."""
    updates = year_band_updates(line_stream(spark, source_dir, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_rows(table_path, batch, ("year", "band"))

    return start(updates, checkpoint_dir, publish, "update", trigger, "year_band_counts")


# -- validation with a quarantine ---------------------------------------------


def start_quarantine(
    spark: SparkSession,
    source_dir: str,
    path: str,
    checkpoint_dir: str,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Validate each arriving line under every schedule profile and store the outcomes under ``path``.

    As in :func:`classgrid.plans.lines.run_quarantine`, rejected (line,
    profile) rows with their first failed rule and accepted lines get folders
    of their own. Lines are judged and written once. Each micro-batch has its
    own ``batch_id`` partition, so a restart that replays a batch rewrites it
    instead of adding copies.
    """
    outcomes = line_outcomes(line_stream(spark, source_dir, max_files_per_trigger))

    def route(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id, ("outcome", "profile"))

    return start(outcomes, checkpoint_dir, route, "append", trigger, "quarantine")


# -- latest version of each section -------------------------------------------


def start_latest_sections(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_dir: str,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
    buckets: int = 1,
) -> StreamingQuery:
    """Merge every arriving batch into the latest-version section table at ``table_path``.

    A line replaces a section's row only if it arrived later, or at the same
    time with a greater line id, so batch sizes and replays do not matter.
    ``buckets`` splits each term of the table by section hash, so frequent
    small batches rewrite only the buckets they touch.
    """
    versions = section_versions(parse_schedule_lines(line_stream(spark, source_dir, max_files_per_trigger)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, table_path, batch, buckets)

    return start(versions, checkpoint_dir, merge, "append", trigger, "latest_sections")


def read_latest_sections(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path)


# -- on-time and late lines per term ------------------------------------------


def term_line_updates(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Streaming per-term counts of yearly-profile lines on time and late.

    A line is on time when the UTC date of its arrival is on or before its
    term's last day of classes. The term calendar is a small static table
    joined to each micro-batch.
    """
    kept = accept(parse_schedule_lines(lines), P5).select("semester_id", "arrived_at")
    dated = kept.join(terms.select("semester_id", "ends_on"), "semester_id")
    on_time = utc_date(F.col("arrived_at")) <= F.col("ends_on")
    return dated.groupBy("semester_id").agg(
        F.count_if(on_time).alias("n_on_time"),
        F.count_if(~on_time).alias("n_late"),
    )


def start_term_line_counts(
    spark: SparkSession,
    source_dir: str,
    terms: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain per-term on-time and late line counts at ``table_path``."""
    updates = term_line_updates(line_stream(spark, source_dir, max_files_per_trigger), terms)

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_rows(table_path, batch, ("semester_id",))

    return start(updates, checkpoint_dir, publish, "update", trigger, "term_line_counts")


# -- incremental daily report -------------------------------------------------


def refresh_daily_room_usage_report(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    report_path: str,
    avg_over: str = "distinct",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One incremental run of the daily room usage report.

    Reads only the files of ``source_dir`` that earlier runs did not take
    (the checkpoint under ``state_dir`` records them), folds their sections
    into the stored section state and meetings table, then rewrites the
    report folder from the meetings table. A run stopped midway is simply
    run again. Returns the report rows.
    """
    base = state_dir.rstrip("/")
    query = start_room_day_usage(
        spark, source_dir, f"{base}/usage", f"{base}/checkpoint", "available_now", max_files_per_trigger
    )
    query.awaitTermination()
    report = daily_report_from_usage(spark, f"{base}/usage", avg_over)
    report_lines(report, "daily").write.mode("overwrite").text(report_path)
    return report


def daily_report_from_usage(spark: SparkSession, usage_path: str, avg_over: str = "distinct") -> DataFrame:
    usage = read_maintained(spark, usage_path, "semester string, day string, location string, meetings bigint")
    return extremes_summary(usage, ("semester", "day"), "meetings", "location", avg_over)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table a streaming job maintains, columns in the schema's order."""
    return read_maintained(spark, path, schema)
