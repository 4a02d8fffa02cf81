"""Room inventory queries on a small hand-built folder with a worked answer."""

from __future__ import annotations

import tempfile

import pytest
from builders import lines_df

from classgrid.plans import inventory


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="classgrid-run-")
    # Made-up schedule lines: a header, a repeated line, a room listed twice, a room with no
    # seats and a room the inventory does not list.
    texts = [
        "Sem ID,Semester,Location,Days,Time,Course Number,Course Name,Enrolled,Capacity",
        "20153,Fall 2015,Oak 101,TR,11:00-12:20,ART 100,Poetry,30,40",
        "20153,Fall 2015,Oak 101,TR,11:00-12:20,ART 100,Poetry,30,40",
        "20153,Fall 2015,Oak 101,MWF,09:00-09:50,MTH 200,Algebra,20,40",
        "20153,Fall 2015,Oak 102,MWF,09:00-09:50,PSY 420,Circuits,40,60",
        "20153,Fall 2015,Oak 103,MWF,09:00-09:50,BIO 110,Cells,90,60",
        "20153,Fall 2015,Elm 5,MWF,09:00-09:50,BIO 120,Plants,90,60",
        "20161,Spring 2016,Oak 101,TR,11:00-12:20,ART 100,Poetry,26,40",
    ]
    lines_df(spark, texts).write.parquet(f"{out}/schedule_lines.parquet")
    rooms = [(1, "Oak", "101", 25, "lecture"), (2, "Oak", "102", 10, "lab"), (3, "Oak", "102", 50, "lab"),
             (4, "Oak", "103", None, "lecture")]
    spark.createDataFrame(rooms, "room_id bigint, hall string, room string, seats int, room_type string").write.parquet(
        f"{out}/rooms.parquet"
    )
    return out


def test_room_capacity_pressure(spark, folder):
    rows = inventory.room_capacity_pressure(spark, folder).collect()
    got = {(r.semester, r.hall, r.room): (r.seats, r.n_lines, r.n_over, round(r.over_share, 6), r.overflow_rank)
           for r in rows}
    assert got == {
        ("Fall 2015", "Oak", "101"): (25, 3, 2, round(2 / 3, 6), 1),
        ("Fall 2015", "Oak", "102"): (50, 1, 0, 0.0, 2),
        ("Spring 2016", "Oak", "101"): (25, 1, 1, 1.0, 1),
    }


def test_room_seat_fit_sums_the_terms(spark, folder):
    rows = {(r.hall, r.room): (r.seats, r.n_lines, r.n_over, r.peak_enrolled)
            for r in inventory.room_seat_fit(spark, folder).collect()}
    assert rows == {("Oak", "101"): (25, 4, 3, 30), ("Oak", "102"): (50, 1, 0, 40)}
