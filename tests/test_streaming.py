"""Streaming jobs over small invented deliveries: restarts, replays and batch equality."""

from __future__ import annotations

import datetime as dt
import json

from compare import rows_of_spark
from pyspark.sql import functions as F

from classgrid.operators.aggregates import room_day_usage
from classgrid.operators.cleaning import P1, P5, SCHEDULE_PROFILES, accept, rejections
from classgrid.operators.aggregates import distinct_sections
from classgrid.operators.transforms import expand_days
from classgrid.plans import reports as R
from classgrid.plans.lines import read_quarantine
from classgrid.sources.lines import parse_schedule_lines
from classgrid.streaming import jobs
from test_fixtures import SCHEDULE_SMALL

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, value string, arrived_at timestamp"


def deliveries(spark):
    """Invented deliveries: the small schedule, re-sent later, plus a late revision of an old term."""
    rows = []
    base = dt.datetime(2016, 1, 1)
    for i, text in enumerate(SCHEDULE_SMALL):
        rows.append((i + 1, "registrar/1/a.csv", i + 1, text, base))
    for i, text in enumerate(SCHEDULE_SMALL[:8]):
        rows.append((100 + i, "registrar/1/b.csv", i + 1, text + "\r", base + dt.timedelta(days=30)))
    rows.append((200, "registrar/1/c.csv", 1, "1,Fall 2015,Oak 101,MWF,9AM,100,Algebra,31,40", dt.datetime(2018, 5, 1)))
    rows.append((201, "registrar/1/c.csv", 2, "1,Fall 2015,Oak 9,TR,9AM,100,Algebra,31,40", dt.datetime(2018, 5, 1)))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def deliver(df, landing, files):
    for f in files:
        df.where(F.col("file_name") == f).write.mode("append").parquet(landing)


def test_room_day_usage_restarts_without_double_counting(spark, tmp_dir):
    lines = deliveries(spark)
    landing, table_path, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/usage", f"{tmp_dir}/ckpt"
    deliver(lines, landing, ["registrar/1/a.csv"])
    jobs.start_room_day_usage(spark, landing, table_path, ckpt, max_files_per_trigger=1).awaitTermination()
    deliver(lines, landing, ["registrar/1/b.csv", "registrar/1/c.csv"])
    jobs.start_room_day_usage(spark, landing, table_path, ckpt, max_files_per_trigger=1).awaitTermination()
    # A third run with nothing new changes nothing.
    jobs.start_room_day_usage(spark, landing, table_path, ckpt).awaitTermination()
    got = jobs.read_table(spark, table_path, "semester string, day string, location string, meetings bigint")
    want = room_day_usage(expand_days(distinct_sections(accept(parse_schedule_lines(lines), P1))))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_year_bands_and_term_counts(spark, tmp_dir):
    lines = deliveries(spark)
    landing = f"{tmp_dir}/in"
    deliver(lines, landing, ["registrar/1/a.csv", "registrar/1/b.csv", "registrar/1/c.csv"])
    yb = f"{tmp_dir}/yb"
    jobs.start_year_band_counts(spark, landing, yb, f"{tmp_dir}/ck1", max_files_per_trigger=1).awaitTermination()
    got = jobs.read_table(spark, yb, "year string, band string, n_lines bigint")
    want = R.p5_band_lines(lines.select("value")).groupBy("year", "band").agg(F.count(F.lit(1)).alias("n_lines"))
    assert rows_of_spark(got) == rows_of_spark(want)

    terms = spark.createDataFrame([("1", dt.date(2016, 1, 15))], "semester_id string, ends_on date")
    tc = f"{tmp_dir}/tc"
    jobs.start_term_line_counts(spark, landing, terms, tc, f"{tmp_dir}/ck2", max_files_per_trigger=1).awaitTermination()
    row = jobs.read_table(spark, tc, "semester_id string, n_on_time bigint, n_late bigint").collect()
    matched = accept(parse_schedule_lines(lines), P5).where(F.col("semester_id") == "1")
    n_late = matched.where(F.col("arrived_at") >= F.lit("2016-01-16").cast("timestamp")).count()
    assert n_late > 0
    assert [(r.semester_id, r.n_on_time, r.n_late) for r in row] == [("1", matched.count() - n_late, n_late)]


def test_incremental_report_equals_batch_report(spark, tmp_dir):
    lines = deliveries(spark)
    landing, state, report = f"{tmp_dir}/in", f"{tmp_dir}/state", f"{tmp_dir}/report"
    deliver(lines, landing, ["registrar/1/a.csv"])
    jobs.refresh_daily_room_usage_report(spark, landing, state, report)
    deliver(lines, landing, ["registrar/1/b.csv", "registrar/1/c.csv"])
    got = jobs.refresh_daily_room_usage_report(spark, landing, state, report)
    want = R.build_daily_room_usage(lines.select("value"))
    assert rows_of_spark(got) == rows_of_spark(want)
    stored = [r.value for r in spark.read.text(report).collect()]
    assert len(stored) == want.count()


def test_a_batch_goes_through_its_state_once(spark, tmp_dir):
    deliver(deliveries(spark), f"{tmp_dir}/in", ["registrar/1/a.csv"])
    query = jobs.start_room_day_usage(spark, f"{tmp_dir}/in", f"{tmp_dir}/usage", f"{tmp_dir}/ckpt")
    query.awaitTermination()
    stored = jobs.read_table(spark, f"{tmp_dir}/usage", "semester string, day string, location string, meetings bigint").count()
    states = {x["operatorName"]: x for x in (json.loads(y.json) for y in query.recentProgress[0].stateOperators)}
    assert states["stateStoreSave"]["numRowsUpdated"] == stored > 0
    # Every distinct section is in the state, so it may not have to fit in memory.
    assert any("rocksdb" in name for name in states["dedupe"]["customMetrics"])
