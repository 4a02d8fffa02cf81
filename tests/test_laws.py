"""Laws the reports keep on any input: duplication, order and partitioning invariance, bounds."""

from __future__ import annotations

import random

import pytest
from compare import rows_of_spark
from builders import lines_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from classgrid.plans import reports as R

HALLS = ["Oak", "Elm", "OAK", "Pine", "Unknown", "R25", "Arr"]
ROOMS = ["101", "1", "ARR", "", "2 East", "B07"]
DAYS = ["MWF", "M-F", "TR", "F-M", "M", "TBA", "", " TR", "S-U", "ARR"]
SLOTS = ["9AM", "10AM", "", "TBA", "11:00-11:50"]
SEMESTERS = ["Fall 2015", "Spring 2016", "Fall 2016", "Fall", "Winter 2005"]
ENROLLED = ["0", "5", "19", "20", "99", "150", "230", "-1", "n/a", " 5", "99999999999"]

# Invented schedule lines drawn from small value pools, including malformed ones.
line = st.builds(
    lambda sem, hall, room, days, slot, course, enrolled, cap, extra: ",".join(
        ["1", sem, f"{hall} {room}".rstrip() if room else hall, days, slot, "100", course, enrolled, cap]
        + (["x"] if extra else [])
    ),
    st.sampled_from(SEMESTERS), st.sampled_from(HALLS), st.sampled_from(ROOMS), st.sampled_from(DAYS),
    st.sampled_from(SLOTS), st.sampled_from(["Algebra", "Biology", "Law"]), st.sampled_from(ENROLLED),
    st.sampled_from(["40", "", "TBD"]), st.booleans(),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(line, min_size=1, max_size=40), st.randoms(use_true_random=False))
def test_copies_and_order_change_nothing(spark, texts, rnd):
    base = lines_df(spark, texts)
    shuffled = list(texts) + [rnd.choice(texts)]
    rnd.shuffle(shuffled)
    other = lines_df(spark, shuffled).repartition(3)
    for build in (R.build_daily_room_usage, R.build_seasonal_slot_usage):
        assert rows_of_spark(build(base)) == rows_of_spark(build(other))


@SETTINGS
@given(st.lists(line, min_size=1, max_size=40))
def test_summary_bounds(spark, texts):
    df = lines_df(spark, texts)
    for avg_over in ("distinct", "rows"):
        for build in (R.build_daily_room_usage, R.build_seasonal_slot_usage, R.build_hall_utilization):
            for r in build(df, avg_over=avg_over).collect():
                assert r.min_value <= r.avg_value <= r.max_value


@SETTINGS
@given(st.lists(line, min_size=1, max_size=60))
def test_shares_bounds(spark, texts):
    df = lines_df(spark, texts)
    totals = {}
    for r in R.build_yearly_size(df).collect():
        totals[r.year] = totals.get(r.year, 0) + r.pct
    assert all(94 <= t <= 100 for t in totals.values())


def test_shares_sum_on_data(spark, sf_small):
    yearly = R.yearly_size_report(spark, sf_small).groupBy("year").sum("pct").collect()
    assert yearly and all(94 <= r[1] <= 100 for r in yearly)
    one = R.department_size_report(spark, sf_small)
    every = R.department_size_report_all_ties(spark, sf_small)
    assert all(r[1] <= 100 for r in one.groupBy("department").sum("pct").collect())
    assert all(94 <= r[1] <= 100 for r in every.groupBy("department").sum("pct").collect())
    assert set(map(tuple, one.collect())) <= set(map(tuple, every.collect()))


@pytest.mark.parametrize("partitions", [1, 5])
def test_partition_count_does_not_matter(spark, sf_small, partitions):
    from classgrid.sources.tables import table

    lines = table(spark, sf_small, "schedule_lines").select("value")
    assert rows_of_spark(R.build_daily_room_usage(lines)) == rows_of_spark(
        R.build_daily_room_usage(lines.repartition(partitions))
    )


def test_empty_input_gives_empty_reports(spark):
    empty = lines_df(spark, [])
    for build in (R.build_daily_room_usage, R.build_seasonal_slot_usage, R.build_hall_utilization, R.build_yearly_size):
        assert build(empty).count() == 0


def test_counts_beyond_four_digits_compare_as_numbers(spark):
    # 10000 invented meetings in one room make a five-digit usage; it must still be the maximum.
    texts = ["1,Fall 2015,Oak 1,M,9AM,1,C%d,1,1" % i for i in range(10000)] + ["1,Fall 2015,Oak 2,M,9AM,1,X,1,1"]
    random.Random(7).shuffle(texts)
    r = R.build_daily_room_usage(lines_df(spark, texts)).first()
    assert (r.min_value, r.min_label, r.max_value, r.max_label) == (1, "Oak 2", 10000, "Oak 1")


def test_case_variants_are_separate_rooms(spark):
    texts = ["1,Fall 2015,Elm 1,M,9AM,1,A,1,1", "1,Fall 2015,ELM 1,M,9AM,1,B,1,1", "1,Fall 2015,ELM 1,M,10AM,1,C,1,1"]
    r = R.build_daily_room_usage(lines_df(spark, texts)).first()
    assert (r.min_value, r.min_label, r.max_value, r.max_label) == (1, "Elm 1", 2, "ELM 1")
