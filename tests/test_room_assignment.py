"""Room assignment against choosing section by section, and the promises that any assignment must keep."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from compare import rows_of_spark

from classgrid.operators.assignment import assign_rooms

SECTION = "semester_id string, course_num string, days string, time_slot string, enrolled int"
ROOM = "hall string, room string, seats int"


def one_by_one(sections: list[tuple], rooms: list[tuple]) -> Counter:
    taken, result = set(), Counter()
    meets = {x: {"M-W": set("MTW"), "W-M": set()}.get(x[2], set(x[2])) for x in sections}
    wanted = [x for x in sections if x[4] and x[4] > 0 and meets[x]]
    for x in sorted(wanted, key=lambda x: (-x[4], -len(meets[x]), "".join(sorted(meets[x])), x[:4])):
        free = [
            (seats, hall, room)
            for hall, room, seats in rooms
            if seats and seats >= x[4] and not any((x[0], x[3], day, hall, room) in taken for day in meets[x])
        ]
        seats, hall, room = min(free, default=(None, None, None))
        taken |= {(x[0], x[3], day, hall, room) for day in meets[x] if hall}
        result[(*x, hall, room, seats)] += 1
    return result


@pytest.mark.parametrize("seed", range(3))
def test_equals_choosing_one_by_one(spark, seed):
    draw = random.Random(seed)
    days = ["MWF", "TR", "M", "M-W", "MM", "W-M", "", "F", "TBA"]
    sections = [
        (draw.choice("12"), f"C {i}", draw.choice(days), draw.choice(["9AM", "10AM", ""]), draw.choice([0, -3, None, 5, 5, 20, 30, 31, 90, 500]))
        for i in range(400)
    ]
    rooms = [(hall, str(i), draw.choice([None, 0, 5, 25, 30, 30, 100])) for hall in ("Oak", "elm") for i in range(14)]
    got = assign_rooms(spark.createDataFrame(sections, SECTION), spark.createDataFrame(rooms, ROOM), ("course_num",))
    assert got.columns == ["semester_id", "course_num", "days", "time_slot", "enrolled", "hall", "room", "seats"]
    assert rows_of_spark(got) == one_by_one(sections, rooms)


def test_without_rooms_every_section_is_left_over(spark):
    sections = spark.createDataFrame([("1", "C 1", "M", "9AM", 3)], SECTION)
    assert [x.hall for x in assign_rooms(sections, spark.createDataFrame([], ROOM), ("course_num",)).collect()] == [None]
