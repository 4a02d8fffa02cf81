"""Hand-derived golden cases for the five reports, the day patterns and the size bands."""

from __future__ import annotations

import pytest
from builders import lines_df
from pyspark.sql import functions as F

from classgrid.functions.bands import size_band
from classgrid.functions.days import day_letters
from classgrid.operators.aggregates import room_utilization
from classgrid.plans import reports as R
from classgrid.plans.reports import p3_room_lines

# Invented schedule lines covering duplicates, placeholders, bad numbers and a 10-field line.
SCHEDULE_SMALL = """1,Fall 2015,Oak 101,MWF,9AM,100,Algebra,30,40
1,Fall 2015,Oak 101,MWF,9AM,500,Algebra,10,40
1,Fall 2015,Oak 101,M-W,10AM,101,Biology,60,80
1,Fall 2015,Oak 101,M,11AM,102,Chemistry,19,20
1,Fall 2015,Oak 101,M,1PM,103,Drama,20,20
1,Fall 2015,Oak 102,M,9AM,104,Ethics,0,20
1,Fall 2015,Elm 1,M,10AM,105,French,220,250
1,Fall 2015,Elm 2,M,9AM,106,Physics,59,60,,
2,Fall 2016,Elm 1,TR,9AM,107,Geology,100,120
3,Spring 2016,Elm 1,F-M,9AM,108,History,140,150
3,Spring 2016,Unknown 9,S,8AM,109,Italian,180,200
3,Spring 2016,R25 Hold,M,9AM,110,Japanese,25,30
3,Spring 2016,Elm Arr,M,9AM,111,Korean,25,30
3,Spring 2016,Online,M,9AM,112,Latin,25,30
3,Spring 2016,Elm 1,ARR,9AM,113,Music,25,30
3,Spring 2016,Elm 1,M,9AM,114,Law, Ethics,25,30
3,Spring 2016,Elm 2,U,8AM,115,Nursing,n/a,30
3,Spring 2016,Elm 2,U,9AM,116,Optics,-1,30
short,row""".splitlines()

# Invented (location, enrolled, repeat) rows for the utilization report.
UTILIZATION_SMALL = [
    ("Elm 1", 10, 9), ("Elm 1", 20, 1), ("Elm 2", 10, 9), ("Elm 2", 20, 1), ("Elm 3", 30, 10),
    ("Elm 4", 30, 9), ("Elm 4", 0, 1), ("Oak 1", 40, 5), ("Oak 1", 20, 5), ("Pine 1", 10, 9),
    ("Pine 1", -10, 1), ("Pine 2 East", 7, 9), ("Pine 2 West", 11, 1),
]

# Invented departmental lines; the last four are rejected.
DEPT_SMALL = """a,b,c,d,CSE,Oak 101,MWF,9AM,x,10,40
a,b,c,d,CSE,Oak 101,MWF,9AM,x,10,40
a,b,c,d,CSE,R25 Hold,TR,9AM,x,20,40
a,b,c,d,CSE,Oak 102,TR,9AM,x,0,40
a,b,c,d,MTH,Elm 1,M,9AM,x,179
a,b,c,d,MTH,Elm 1,M,9AM,x,180,200
a,b,c,d,MTH,Elm 1,M,9AM,x,219,250
a,b,c,d,MTH,Elm 1,M,9AM,x, 50,60
a,b,c,d,MTH,Elm 1,M,9AM,x,-3,60
a,b,c,d,MTH,Elm 1,Unk,9AM,x,50,60
a,b,c,d,MTH,Elm 1,M,9AM,x,50,60,extra""".splitlines()


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def schedule_small(spark):
    return lines_df(spark, SCHEDULE_SMALL)


@pytest.fixture(scope="module")
def utilization_small(spark):
    texts = []
    for loc, enrolled, repeat in UTILIZATION_SMALL:
        texts += [f"1,Fall 2015,{loc},M,9AM,1,X,{enrolled},500"] * repeat
    return lines_df(spark, texts)


@pytest.fixture(scope="module")
def dept_small(spark):
    return lines_df(spark, DEPT_SMALL)


def test_daily_room_usage(schedule_small):
    got = rows(R.build_daily_room_usage(schedule_small), "semester", "day")
    assert got == [
        ("Fall 2015", "F", 1, "Oak 101", 1, "Oak 101", 1),
        ("Fall 2015", "M", 1, "Elm 1", 4, "Oak 101", 2),
        ("Fall 2015", "T", 1, "Oak 101", 1, "Oak 101", 1),
        ("Fall 2015", "W", 2, "Oak 101", 2, "Oak 101", 2),
        ("Fall 2016", "R", 1, "Elm 1", 1, "Elm 1", 1),
        ("Fall 2016", "T", 1, "Elm 1", 1, "Elm 1", 1),
        ("Spring 2016", "S", 1, "Unknown 9", 1, "Unknown 9", 1),
        ("Spring 2016", "U", 2, "Elm 2", 2, "Elm 2", 2),
    ]


def test_daily_room_usage_row_mean(schedule_small):
    got = R.build_daily_room_usage(schedule_small, avg_over="rows")
    assert got.where("semester = 'Fall 2015' AND day = 'M'").first()["avg_value"] == 1


def test_seasonal_slot_usage(schedule_small):
    got = rows(R.build_seasonal_slot_usage(schedule_small), "season")
    assert got == [("Fall", 1, "11AM", 7, "9AM", 4), ("Spring", 1, "8AM", 1, "8AM", 1)]
    row_mean = R.build_seasonal_slot_usage(schedule_small, avg_over="rows")
    assert row_mean.where("season = 'Fall'").first()["avg_value"] == 3


def test_yearly_size(schedule_small):
    got = rows(R.build_yearly_size(schedule_small), "year", "pct", "band")
    assert got == [
        ("2015", "060-099", 12), ("2015", "000-019", 25), ("2015", "220-Inf", 25), ("2015", "020-059", 37),
        ("2016", "020-059", 33), ("2016", "100-139", 33), ("2016", "140-179", 33),
    ]
    lowest = {(r.year, r.band): r.pct for r in R.build_yearly_size(schedule_small, zero="lowest").collect()}
    assert lowest[("2015", "000-019")] == 37 and lowest[("2015", "220-Inf")] == 12


def test_room_utilization(utilization_small):
    got = rows(room_utilization(p3_room_lines(utilization_small)).select("hall", "room", "utilization"), "hall", "room")
    assert got == [("Elm", "1", 55), ("Elm", "2", 55), ("Elm", "3", 100), ("Oak", "1", 75), ("Pine", "1", 80), ("Pine", "2", 67)]


def test_hall_utilization(utilization_small):
    got = rows(R.build_hall_utilization(utilization_small), "hall")
    assert got == [("Elm", 55, "1", 100, "3", 77), ("Oak", 75, "1", 75, "1", 75), ("Pine", 67, "2", 80, "1", 73)]
    row_mean = R.build_hall_utilization(utilization_small, avg_over="rows")
    assert row_mean.where("hall = 'Elm'").first()["avg_value"] == 70


def test_department_size(dept_small):
    assert rows(R.build_department_size(dept_small), "department", "pct") == [
        ("CSE", 25, "020-059"), ("CSE", 50, "000-019"), ("MTH", 33, "140-179"), ("MTH", 66, "180-219"),
    ]
    all_ties = set(map(tuple, R.build_department_size(dept_small, ties="all").collect()))
    assert ("CSE", 25, "220-Inf") in all_ties and len(all_ties) == 5


DAY_PATTERNS = [
    ("MWF", "MWF"), ("M-F", "MTWRF"), ("S-U", "SU"), ("W-W", "W"), ("F-M", ""), ("M-WF", "MTW"),
    ("MW-F", ""), ("M-", ""), ("X-F", ""), ("m-f", ""), ("MM", "MM"), ("TBA", "TBA"), ("", ""),
    (" TR", " TR"),
]


def test_day_patterns(spark):
    df = spark.createDataFrame(DAY_PATTERNS, "pattern string, expected string")
    got = df.select("pattern", "expected", F.array_join(day_letters("pattern"), "").alias("got")).collect()
    assert [(r.pattern, r.got) for r in got] == [(p, e) for p, e in DAY_PATTERNS]


SIZE_BANDS = [
    (-1, None), (0, "220-Inf"), (1, "000-019"), (19, "000-019"), (20, "020-059"), (59, "020-059"),
    (60, "060-099"), (99, "060-099"), (100, "100-139"), (139, "100-139"), (140, "140-179"),
    (179, "140-179"), (180, "180-219"), (219, "180-219"), (220, "220-Inf"), (5000, "220-Inf"),
]


def test_size_bands(spark):
    df = spark.createDataFrame(SIZE_BANDS, "enrolled int, band string")
    got = df.select("enrolled", size_band("enrolled").alias("got"), size_band("enrolled", "lowest").alias("low"))
    for r, (e, band) in zip(got.orderBy("enrolled").collect(), SIZE_BANDS):
        assert r.got == band
        assert r.low == ("000-019" if e == 0 else band)
