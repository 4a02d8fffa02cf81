"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from classgrid.plans import audits, courses, inventory, lines, report_text, reports, usage
from classgrid.session import bounded_tasks
EXTRA = {
    "approx_distinct_rooms_per_semester": usage.approx_distinct_rooms_per_semester,
    "approx_enrollment_quantiles_by_department": usage.approx_enrollment_quantiles_by_department,
    "approx_top_locations": usage.approx_top_locations,
    "enrollment_forecast": courses.enrollment_forecast,
    "schedule_rejections": lines.schedule_rejections,
    "dept_rejections": lines.dept_rejections,
}

# Composing accents takes Python, but only for distinct spellings and the room inventory, never for raw lines.
PYTHON_ON_SPELLINGS = {"match_locations_to_inventory"}

SPLIT = "split(rtrim(CASE WHEN EndsWith(value"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [reports.daily_room_usage_report, reports.hall_utilization_report, reports.yearly_size_report,
     reports.department_size_report, usage.room_day_usage, lines.keep_field_count],
)
def test_scan_reads_only_needed_columns(spark, sf_small, query):
    plan = plan_text(query(spark, sf_small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas
    for schema in schemas:
        assert "arrived_at" not in schema and "file_name" not in schema and "line_no" not in schema


def test_size_report_has_one_shuffle_before_the_result(spark, sf_small):
    plan = plan_text(reports.department_size_report(spark, sf_small))
    assert plan.count("Exchange hashpartitioning") == 1


def test_lines_never_shuffle_into_a_join(spark, sf_small):
    for query in (
        inventory.room_seat_fit, inventory.room_capacity_pressure, inventory.rooms_missing_from_inventory,
        audits.late_files,
    ):
        plan = plan_text(query(spark, sf_small))
        # Either the small table is broadcast to the lines, or the lines are aggregated first.
        if "SortMergeJoin" in plan:
            assert "HashAggregate" in plan[plan.find("SortMergeJoin"):]
        else:
            assert "BroadcastHashJoin" in plan


def test_first_stage_of_the_reports_gets_more_tasks_with_more_input(spark, tmp_dir, monkeypatch):
    path, key = f"{tmp_dir}/lines", "spark.sql.shuffle.partitions"
    spark.range(200_000).selectExpr("sha2(cast(id as string), 256) as value").repartition(12).write.parquet(path)
    raw, own, seen = spark.read.parquet(path), spark.conf.get(key), []
    with bounded_tasks(raw, "100k"):
        seen.append(int(spark.conf.get(key)))
    assert seen[0] >= 12 > int(own)
    assert spark.conf.get(key) == own

    def stage(rows):
        seen.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        return rows

    monkeypatch.setattr(report_text, "first_stage", stage)
    monkeypatch.setattr(report_text, "schedule_reports", lambda rows: {})
    report_text.all_reports(spark, raw, raw)
    assert seen[1] == "16m" != spark.conf.get("spark.sql.files.maxPartitionBytes")
