"""Audit, inventory and usage queries on one small folder, with every expected row worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from compare import rows_of_spark

from classgrid.plans import inventory, usage

ON_TIME, LATE, SPRING = dt.datetime(2015, 12, 1, 12), dt.datetime(2016, 1, 5, 12), dt.datetime(2016, 2, 1, 12)

# Made-up deliveries: a re-sent line with a carriage return, enrollments that are no numbers or zero,
# and at the end a revision of the section three lines before it.
DELIVERED = [
    ("registrar/20154/a.csv", ON_TIME, "20154,Fall 2015,Oak 101,MW,9AM,100,Algebra,30,40"),
    ("registrar/20154/a.csv", ON_TIME, "20154,Fall 2015,Oak 101,M,9AM,200,Biology,50,40"),
    ("registrar/20154/a.csv", ON_TIME, "20154,Fall 2015,Elm 5,TR,10AM,300,Chemistry,n/a,30"),
    ("registrar/20154/b.csv", LATE, "20154,Fall 2015,Oak 101,MW,9AM,100,Algebra,30,40\r"),
    ("registrar/20154/b.csv", LATE, "20154,Fall 2015,Ash 7,F,11AM,400,Drama,0,30"),
    ("registrar/20162/c.csv", SPRING, "20162,Spring 2016,Oak 101,F,9AM,100,Algebra,20,10"),
    ("registrar/20162/c.csv", SPRING, "20162,Spring 2016,Oak 102,F,9AM,100,Algebra,n/a,40"),
    ("registrar/20162/c.csv", SPRING, "20162,Spring 2016,Pine 3,W,2PM,500,Ethics,25,30"),
    ("registrar/20162/c.csv", SPRING, "20162,Spring 2016,Oak 101,F,9AM,100,Algebra,8,10"),
]

# Made-up departmental lines.
DEPARTMENTAL = [
    ("dept/20154/a.csv", ON_TIME, "20154,Fall 2015,100,Algebra,MTH,Oak 101,MW,9AM,LEC,10,40"),
    ("dept/20154/a.csv", ON_TIME, "20154,Fall 2015,101,Sets,MTH,Oak 101,TR,9AM,LEC,19,40"),
    ("dept/20154/a.csv", ON_TIME, "20152,Spring 2015,102,Logic,MTH,Oak 101,F,9AM,LEC,60"),
    ("dept/20154/a.csv", ON_TIME, "20164,Fall 2016,102,Logic,MTH,Oak 101,F,9AM,LEC,0,40"),
    ("dept/20154/a.csv", ON_TIME, "20164,Fall 2016,102,Logic,MTH,Oak 101,F,9AM,LEC,many,40"),
]

ROOMS = [(1, "Oak", "101", 40), (2, "Oak", "102", 20), (3, "Oak", "102", 30), (4, "Elm", "5", None), (5, "Fir", "1", 10)]

TERMS = [
    ("20154", "Fall 2015", "Fall", 2015, dt.date(2015, 8, 31), dt.date(2015, 12, 18)),
    ("20162", "Spring 2016", "Spring", 2016, dt.date(2016, 1, 25), dt.date(2016, 5, 10)),
]


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="classgrid-run-")
    for name, delivered in (("schedule_lines", DELIVERED), ("dept_lines", DEPARTMENTAL)):
        rows = [(i, file, i, text, arrived) for i, (file, arrived, text) in enumerate(delivered, start=1)]
        schema = "line_id bigint, file_name string, line_no int, value string, arrived_at timestamp"
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    spark.createDataFrame(ROOMS, "room_id bigint, hall string, room string, seats int").write.parquet(f"{out}/rooms.parquet")
    schema = "semester_id string, semester string, season string, year int, starts_on date, ends_on date"
    spark.createDataFrame(TERMS, schema).write.parquet(f"{out}/terms.parquet")
    return out


def test_ties_at_the_last_place_all_appear(spark, folder):
    assert rows_of_spark(usage.top_rooms_per_semester(spark, folder, k=2)) == Counter(
        [
            ("Fall 2015", "Oak 101", 3, 1),
            ("Fall 2015", "Elm 5", 2, 2),
            ("Spring 2016", "Oak 101", 1, 1),
            ("Spring 2016", "Oak 102", 1, 1),
            ("Spring 2016", "Pine 3", 1, 1),
        ]
    )
