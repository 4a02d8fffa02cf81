"""Operators on their own: single-rule filters, shares, sorting, readers."""

from __future__ import annotations

import os

from compare import rows_of_spark
from builders import lines_df

from classgrid.functions.bands import BAND_LABELS, band_labels
from classgrid.operators import aggregates as A
from classgrid.operators import cleaning as C
from classgrid.operators.transforms import SECTION_KEYS, expand_days
from classgrid.plans.lines import dept_raw, schedule_raw
from classgrid.plans.reports import p4_band_lines, p5_band_lines
from classgrid.sources.lines import parse_schedule_lines, read_dept_schedule, read_schedule

# Made-up export lines with one property each.
LINES = [
    "1,Fall 2015,Oak 101,MWF,9AM,100,Algebra,30,40",
    "1,Fall 2015,Oak 101,MWF,9AM,100,Algebra",
    "1,Fall 2015,Oak 101,MWF,9AM,100,Law, Ethics,30,40",
    "1,Fall 2015,UNKNOWN 1,MWF,9AM,100,Algebra,30,40",
    "1,Fall 2015,Oak,MWF,9AM,100,Algebra,30,40",
    "1,Fall 2015,Oak 101,MWF,9AM,100,Algebra, 30,40",
    "1,Fall 2015,Oak 101,MWF,9AM,100,Algebra,0,40",
    "1,Fall 2015,Oak 101,MWF,9AM,100,Algebra,-2,x",
]


def ids(df):
    return sorted(r.line_id for r in df.select("line_id").collect())


def test_single_rule_filters(spark):
    parsed = parse_schedule_lines(lines_df(spark, LINES))
    assert ids(C.filter_field_count(parsed, 7, 9)) == [1, 2, 4, 5, 6, 7, 8]
    assert ids(C.drop_placeholders(parsed)) == [1, 2, 3, 5, 6, 7, 8]
    assert ids(C.require_room(parsed)) == [1, 2, 3, 4, 6, 7, 8]
    # Line 3's comma shifts its fields: enrolled is " Ethics", not an Int.
    assert ids(C.require_ints(parsed, ("enrolled",))) == [1, 4, 5, 7, 8]
    assert ids(C.filter_enrollment(parsed, "nonzero")) == [1, 4, 5, 8]
    assert ids(C.filter_enrollment(parsed, "nonnegative")) == [1, 4, 5, 7]
    counts = spark.createDataFrame([(1, 9), (2, 10), (3, 11)], "line_id bigint, n_lines bigint")
    assert ids(C.min_support(counts, "n_lines")) == [2, 3]


def test_band_labels_follow_the_edges():
    assert BAND_LABELS == ("000-019", "020-059", "060-099", "100-139", "140-179", "180-219", "220-Inf")
    assert band_labels((10, 100)) == ("000-009", "010-099", "100-Inf")
    assert band_labels((20, 60, 100, 140, 180, 221))[:-1] == BAND_LABELS[:5] + ("180-220",)


def test_band_shares_equal_histogram_and_window(spark, sf_small):
    for lines, by in ((p4_band_lines(dept_raw(spark, sf_small)), ("department",)),
                      (p5_band_lines(schedule_raw(spark, sf_small)), ("year",))):
        one_pass = A.band_shares(lines, by)
        windowed = A.percent_of_group(A.band_histogram(lines, by), by)
        assert rows_of_spark(one_pass.select(*by, "band", "n_lines", "pct")) == rows_of_spark(
            windowed.select(*by, "band", "n_lines", "pct")
        )


def test_sort_by_metric(spark):
    df = spark.createDataFrame(
        [("b", 2, "x"), ("a", 10, "y"), ("a", 9, "z"), ("a", 9, "w")], "g string, v bigint, l string"
    )
    assert [tuple(r) for r in A.sort_by_metric(df, ("g",), "v", "l").collect()] == [
        ("a", 9, "w"), ("a", 9, "z"), ("a", 10, "y"), ("b", 2, "x")
    ]


def test_text_readers(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/s")
    with open(f"{tmp_dir}/s/a.csv", "w", newline="") as fh:
        fh.write("\r\n".join(LINES) + "\r\n")
    parsed = read_schedule(spark, f"{tmp_dir}/s").collect()
    assert len(parsed) == len(LINES) and parsed[0].capacity == "40"
    os.makedirs(f"{tmp_dir}/d")
    with open(f"{tmp_dir}/d/a.csv", "w") as fh:
        fh.write("20154,Fall 2015,MTH 1,Calc,MTH,Oak 1,MW,9AM,LEC,45\n")
    row = read_dept_schedule(spark, f"{tmp_dir}/d").first()
    assert (row.n_fields, row.department, row.enrolled) == (10, "MTH", "45")


def test_days_are_counted_within_each_section(spark):
    section = spark.createDataFrame([("Fall 2015", "Oak 1", days, "9AM", "Algebra") for days in ("MM", "M-W", "")], list(SECTION_KEYS))
    expanded = expand_days(section)
    assert sorted((r.days, r.day, r.n) for r in expanded.collect()) == [("M-W", "M", 1), ("M-W", "T", 1), ("M-W", "W", 1), ("MM", "M", 2)]
    assert "Aggregate" not in expanded._jdf.queryExecution().executedPlan().toString()
