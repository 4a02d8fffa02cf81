"""Group arriving schedule files into deliveries per term, and show how long the feed was silent before each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from classgrid.sources.maintained import Update, read_maintained, replace_by
from classgrid.streaming.jobs import line_stream, start

SILENT_DAYS = 30
DAY = 86_400_000_000  # in microseconds
FILE = ("semester_id", "file_name", "arrived_at")
DELIVERY_SCHEMA = "semester_id string, started_at timestamp, ended_at timestamp, files bigint, lines bigint, silent_days int"


def file_arrivals(lines: DataFrame) -> DataFrame:
    """Lines per term, file and arrival. The term is the folder below the first one of the file name; files elsewhere are left out."""
    term = F.get(F.split("file_name", "/", 3), 1)
    placed = lines.where(F.size(F.split("file_name", "/", 3)) == 3).select(term.alias("semester_id"), "file_name", "arrived_at")
    return placed.groupBy(*FILE).agg(F.count("*").alias("lines"))


def deliveries(arrivals: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """One row per delivery: files of a term that follow each other without more than ``silent_days`` days between them.

    ``silent_days`` in the result is the number of whole days since the term's
    previous delivery ended, null for its first.
    """
    in_order = Window.partitionBy("semester_id").orderBy("arrived_at")
    at = F.unix_micros("arrived_at")
    late = F.coalesce(at - F.lag(at).over(in_order) > silent_days * DAY, F.lit(False))
    numbered = arrivals.withColumn("late", late).withColumn("delivery", F.sum(F.col("late").cast("int")).over(in_order))
    single = numbered.groupBy("semester_id", "delivery").agg(
        F.min("arrived_at").alias("started_at"),
        F.max("arrived_at").alias("ended_at"),
        F.count_distinct("file_name").alias("files"),
        F.sum("lines").alias("lines"),
    )
    before = F.lag(F.unix_micros("ended_at")).over(Window.partitionBy("semester_id").orderBy("delivery"))
    silent = F.floor((F.unix_micros("started_at") - before) / DAY).cast("int")
    return single.select("semester_id", "started_at", "ended_at", "files", "lines", silent.alias("silent_days"))


def start_delivery_sessions(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_dir: str,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the deliveries of every term at ``table_path`` as files arrive, those still open included.

    The stream's state counts the lines of each file, so it grows with files
    and not with lines, and no file is ever too late: one that arrives out of
    order may join two deliveries. Each batch rewrites the terms it touches.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        update = Update(batch.sparkSession, table_path)
        _, arrivals = update.merge(batch, replace_by(*FILE), "semester_id", table="files")
        update.merge(deliveries(arrivals), lambda _, new: new, "semester_id", table="deliveries")
        update.commit()

    return start(file_arrivals(line_stream(spark, source_dir, max_files_per_trigger)), checkpoint_dir, publish, "update", trigger, "delivery_sessions")


def read_deliveries(spark: SparkSession, table_path: str) -> DataFrame:
    """The current deliveries."""
    return read_maintained(spark, table_path, DELIVERY_SCHEMA, "deliveries")
