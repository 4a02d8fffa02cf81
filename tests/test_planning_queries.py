"""Section history, reconciliation, room planning and dashboard queries on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from compare import rows_of_spark

from classgrid.plans import inventory, usage

FIRST, SECOND, THIRD, LAST = (dt.datetime(2015, 9, day, 8) for day in (1, 2, 3, 4))

# Made-up deliveries: Algebra grows, is re-sent and shrinks back; two Biology meetings overlap in one room.
DELIVERED = [
    (FIRST, "20154,Fall 2015,Oak 101,M,9:00-10:00,100,Algebra,30,40"),
    (SECOND, "20154,Fall 2015,Oak 101,M,9:00-10:00,100,Algebra,35,40"),
    (THIRD, "20154,Fall 2015,Oak 101,M,9:00-10:00,100,Algebra,35,40"),
    (LAST, "20154,Fall 2015,Oak 101,M,9:00-10:00,100,Algebra,30,40"),
    (FIRST, "20154,Fall 2015,OAK 7,M,09:30-11:00,200,Biology,10,TBD"),
    (FIRST, "20154,Fall 2015,OAK 7,MM,10:30-11:30 ,200,Biology,0,20"),
    (FIRST, "20154,Fall 2015,Café́ 7 East,M,noon,300,Drama,65,70"),
    (FIRST, "20154,Fall 2015,TBA"),
    (FIRST, ""),
    (FIRST, ",,,"),
]

# Made-up departmental lines: Algebra agrees, Drama has another enrollment, Ethics is unknown to the registrar.
DEPARTMENTAL = [
    (FIRST, "20154,Fall 2015,100,Algebra,MTH,Oak 101,M,9:00-10:00,LEC,99,40"),
    (SECOND, "20154,Fall 2015,100,Algebra,MTH,Oak 101,M,9:00-10:00,LEC,30,40"),
    (FIRST, "20154,Fall 2015,300,Drama,ART,Elm 7,M,noon,LEC,60,70"),
    (FIRST, "20154,Fall 2015,400,Ethics,PHI,Elm 8,M,noon,LEC,5,70"),
]

ROOMS = [(5, "Oak", "101"), (4, "oak", "101"), (6, "Oak", "7"), (7, "CAFÉ́", "7"), (8, "Oak Annex", "101")]
SEATS = [(1, "Oak", "101", "20154", 40), (2, "Oak", "101", "20154", 70), (3, "Oak", "7", "20154", None), (4, "Oak", "7", "20162", 90)]


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="classgrid-run-")
    for name, delivered in (("schedule_lines", DELIVERED), ("dept_lines", DEPARTMENTAL)):
        rows = [(i, "a.csv", i, text, arrived) for i, (arrived, text) in enumerate(delivered, start=1)]
        schema = "line_id bigint, file_name string, line_no int, value string, arrived_at timestamp"
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    spark.createDataFrame(ROOMS, "room_id bigint, hall string, room string").write.parquet(f"{out}/rooms.parquet")
    schema = "seat_id bigint, hall string, room string, semester_id string, seats int"
    spark.createDataFrame(SEATS, schema).write.parquet(f"{out}/room_term_seats.parquet")
    terms = [("20154", "Fall", 2015), ("20162", "Spring", 2016)]
    spark.createDataFrame(terms, "semester_id string, season string, year int").write.parquet(f"{out}/terms.parquet")
    return out


def test_rooms_of_each_size_against_sections(spark, folder):
    assert rows_of_spark(inventory.room_size_shortage(spark, folder)) == Counter(
        [
            ("20154", "M", "9:00-10:00", 1, 1, 1, 0),
            ("20154", "M", "9:00-10:00", 20, 1, 1, 0),
            ("20154", "M", "09:30-11:00", 1, 1, 1, 0),
            ("20154", "M", "noon", 1, 1, 1, 0),
            ("20154", "M", "noon", 20, 1, 1, 0),
            ("20154", "M", "noon", 60, 1, 1, 0),
        ]
    )


def test_spellings_of_one_room(spark, folder):
    assert rows_of_spark(inventory.match_locations_to_inventory(spark, folder)) == Counter(
        [
            ("Oak 101", 4, 4, "oak", "101"),
            ("OAK 7", 2, 6, "Oak", "7"),
            ("Café́ 7 East", 1, 7, "CAFÉ́", "7"),
            ("TBA", 1, None, None, None),
        ]
    )


def test_overlapping_meetings_use_a_room_once(spark, folder):
    # Oak 101 for 60 minutes, and OAK 7 from half past nine to half past eleven.
    assert rows_of_spark(usage.peak_rooms_in_use(spark, folder)) == Counter([("Fall 2015", "M", 2, "09:30", 180)])
