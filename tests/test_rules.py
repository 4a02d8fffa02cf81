"""Field rules, parsing and profile validation on crafted lines, odd ones included."""

from __future__ import annotations

import pytest
from builders import lines_df

from classgrid.functions.text import hall_of, has_piece, is_int, piece, room_of, room_rule, to_int, trim_text
from classgrid.operators.cleaning import P1, P2, P3, P5, SCHEDULE_PROFILES, outcomes, rejections
from classgrid.sources.lines import parse_dept_lines, parse_schedule_lines


def parse_one(spark, text):
    return parse_schedule_lines(lines_df(spark, [text])).first()


# Made-up export lines: carriage returns, trailing commas, a comma in a name, empty lines.
@pytest.mark.parametrize(
    "text,n_fields,last",
    [
        ("1,Fall 2015,Oak 101,MWF,9AM,100,Algebra,30,40", 9, ("capacity", "40")),
        ("1,Fall 2015,Oak 101,MWF,9AM,100,Algebra,30,40\r", 9, ("capacity", "40")),
        ("1,Fall 2015,Oak 101,MWF,9AM,100,Algebra,30,\r", 8, ("enrolled", "30")),
        ("1,Fall 2015,Oak 101,MWF,9AM,100,Algebra,30,40\r\r", 9, ("capacity", "40\r")),
        ("1,Fall 2015,Oak 101,MWF,9AM,100,Algebra,30,40,,,", 9, ("capacity", "40")),
        ("1,Fall 2015,Oak 101,MWF,9AM,100,Law, Ethics,30,40", 10, ("capacity", "30")),
        ("1,,,,", 1, ("semester_id", "1")),
        (",,,", 0, ("semester_id", None)),
        ("", 1, ("semester_id", "")),
        ("\r", 1, ("semester_id", "")),
        (" , ", 2, ("semester", " ")),
    ],
)
def test_fields(spark, text, n_fields, last):
    row = parse_one(spark, text)
    assert row.n_fields == n_fields
    assert row[last[0]] == last[1]


def test_dept_layout(spark):
    row = parse_dept_lines(lines_df(spark, ["20154,Fall 2015,MTH 1,Calc,MTH,Oak 1,MW,9AM,LEC,45"])).first()
    assert (row.n_fields, row.department, row.location, row.method, row.enrolled, row.capacity) == (
        10, "MTH", "Oak 1", "LEC", "45", None
    )


@pytest.mark.parametrize(
    "text,ok,value",
    [
        ("45", True, 45), ("+45", True, 45), ("-3", True, -3), ("007", True, 7), (" 45", False, None),
        ("45 ", False, None), ("45.0", False, None), ("n/a", False, None), ("", False, None),
        ("99999999999", False, None), ("2147483647", True, 2147483647), ("-2147483648", True, -2147483648),
        ("2147483648", False, None), ("٣", False, None), (None, False, None),
    ],
)
def test_int_rule(spark, text, ok, value):
    row = spark.createDataFrame([(text,)], "s string").select(is_int("s").alias("ok"), to_int("s").alias("v")).first()
    assert (row.ok, row.v) == (ok, value)


@pytest.mark.parametrize(
    "location,hall,room,has_room",
    [
        ("Oak 101", "Oak", "101", True), ("Oak  101", "Oak", "", False), ("Oak 101 East", "Oak", "101", True),
        ("Elm Arr", "Elm", "Arr", False), ("Elm arr", "Elm", "arr", False), ("Oak", "Oak", None, False),
        ("Oak ", "Oak", None, False), ("Oak \t", "Oak", "", False), (" Oak 101", "", "Oak", True),
        ("Oak\t101", "Oak\t101", None, False), ("Oak 101\t", "Oak", "101", True), ("", "", None, False),
    ],
)
def test_location_pieces(spark, location, hall, room, has_room):
    row = (
        spark.createDataFrame([(location,)], "location string")
        .select(hall_of("location").alias("h"), room_of("location").alias("r"), room_rule("location").alias("ok"))
        .first()
    )
    assert (row.h, row.r, row.ok) == (hall, room, has_room)


def test_trim_removes_control_characters(spark):
    row = spark.createDataFrame([("\t\x01 x y \r\n",)], "s string").select(trim_text("s").alias("t")).first()
    assert row.t == "x y"


def test_semester_pieces(spark):
    df = spark.createDataFrame([("Fall 2015",), ("Fall",), ("Fall ",), ("Fall  2015",), ("",)], "s string")
    got = df.select(piece("s", 0).alias("a"), piece("s", 1).alias("b"), has_piece("s", 1).alias("y")).collect()
    assert [tuple(r) for r in got] == [
        ("Fall", "2015", True), ("Fall", None, False), ("Fall", None, False), ("Fall", "", True), ("", None, False)
    ]


# Invented lines, each failing (or passing) a known rule of each profile.
REASON_CASES = [
    ("1,Fall 2015,Oak 101,MWF,9AM,100,Algebra,30,40", {}),
    ("1,Fall 2015,Oak 101,MWF,9AM,100,Algebra", {"P3": "fields", "P5": "fields"}),
    ("1,Fall 2015,Oak 101,MWF,9AM,100,Algebra,30", {"P3": "fields"}),
    ("1,Fall 2015,Oak 101,MWF,9AM,100,Law, Ethics,30,40", {"P1": "fields", "P2": "fields", "P3": "fields", "P5": "fields"}),
    ("1,Fall 2015,Unknown 9,S,8AM,109,Italian,180,200", {"P2": "placeholder", "P3": "placeholder", "P5": "placeholder"}),
    ("1,Fall 2015, unkwn 9,S,8AM,109,Italian,180,200", {"P1": "placeholder", "P2": "placeholder", "P3": "placeholder", "P5": "placeholder"}),
    ("1,Fall 2015,R25 Hold,M,9AM,110,Japanese,25,30", {"P1": "placeholder", "P2": "placeholder", "P3": "placeholder"}),
    ("1,Fall 2015,Arrow 1,M,9AM,110,Japanese,25,30", {p: "placeholder" for p in ("P1", "P2", "P3", "P5")}),
    ("1,Fall 2015,Online,M,9AM,112,Latin,25,30", {p: "room" for p in ("P1", "P2", "P3", "P5")}),
    ("1,Fall 2015,Oak 1,Unk,9AM,112,Latin,25,30", {"P2": "placeholder", "P5": "placeholder"}),
    ("1,Fall 2015,Oak 1,M,\tarr,112,Latin,25,30", {p: "placeholder" for p in ("P1", "P2", "P3", "P5")}),
    ("1,Fall 2015,Oak 1,M,9AM,112,Latin,n/a,30", {"P3": "number", "P5": "number"}),
    ("1,Fall 2015,Oak 1,M,9AM,112,Latin,30,TBD", {"P3": "number"}),
    ("1,Fall 2015,Oak 1,M,9AM,112,Latin,0,30", {"P3": "enrollment"}),
    ("1,Fall 2015,Oak 1,M,9AM,112,Latin,-4,30", {"P5": "enrollment"}),
    ("1,Fall2015,Oak 1,M,9AM,112,Latin,4,30", {"P5": "semester"}),
    ("1,Fall 2015,Oak 1,M,9AM,112,Latin, 4,30", {"P3": "number", "P5": "number"}),
    ("1,Fall 2015,Oak 1,M,9AM,112,Latin,4,30\r", {}),
]


def test_reasons(spark):
    texts = [t for t, _ in REASON_CASES]
    got = rejections(parse_schedule_lines(lines_df(spark, texts)), SCHEDULE_PROFILES).collect()
    found = {}
    for r in got:
        found.setdefault(r.line_id, {})[r.profile] = r.reason
    for i, (text, expected) in enumerate(REASON_CASES, start=1):
        assert found.get(i, {}) == expected, text


def test_outcomes_cover_every_profile(spark):
    parsed = parse_schedule_lines(lines_df(spark, [t for t, _ in REASON_CASES]))
    got = outcomes(parsed, (P1, P2, P3, P5)).groupBy("line_id").count().collect()
    assert len(got) == len(REASON_CASES) and all(r["count"] == 4 for r in got)
