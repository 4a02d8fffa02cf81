"""Assign rooms to sections that meet at the same time.

The largest sections choose first; of equal ones those with more meeting days,
which are harder to place. Each takes the smallest sufficient room that is free
on all its days. That order makes every choice depend on the ones before, but
sections of one size and day pattern are alike, and so are rooms with one
number of seats. The choices are therefore made for counts of alike sections
and runs of alike rooms: what a task holds for a time slot is bounded by the
numbers of class sizes and day patterns, not by how many sections there are.
"""

from __future__ import annotations

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from classgrid.functions.days import day_letters

SLOT = ("semester_id", "time_slot")
ALIKE = (*SLOT, "meets", "enrolled")
CHOICES = "semester_id string, time_slot string, meets string, enrolled int, first_section long, seats int, first_room long, n long"


def _choose(slot: pa.Table, rooms: list[tuple[int, int]]) -> pa.Table:
    """Rooms for the counted sections of one time slot; ``rooms`` lists (seats, number of rooms) by rising seats."""
    sizes = [seats for seats, _ in rooms]
    # Per number of seats: runs of rooms, first to last, that are taken on the same days.
    runs = [[(0, n, frozenset())] for _, n in rooms]
    chosen = []
    for row in sorted(slot.to_pylist(), key=lambda x: (-x["enrolled"], -len(x["meets"]), x["meets"])):
        days, placed = frozenset(row["meets"]), 0
        for i in range(bisect_left(sizes, row["enrolled"]), len(sizes)):
            if placed == row["n"]:
                break
            changed = []
            for start, end, taken in runs[i]:
                n = 0 if taken & days else min(row["n"] - placed, end - start)
                if n:
                    chosen.append({**row, "first_section": placed, "seats": sizes[i], "first_room": start, "n": n})
                    changed.append((start, start + n, taken | days))
                    placed += n
                if start + n < end:
                    changed.append((start + n, end, taken))
            runs[i] = changed
    kinds = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    names = [x.split()[0] for x in CHOICES.split(", ")]
    return pa.Table.from_pylist(chosen, pa.schema(zip(names, kinds, strict=True)))


def assign_rooms(sections: DataFrame, rooms: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """``sections`` with the ``hall``, ``room`` and ``seats`` that each gets; null if no free room is large enough.

    ``sections`` has ``semester_id``, ``time_slot``, ``days`` and ``enrolled``;
    among alike sections the first by ``order`` gets the first room. Sections
    without students or without a meeting day need no room and are left out.
    ``rooms`` has one row per ``hall`` and ``room`` with its ``seats``, and of
    equal rooms the first by name is taken. No room hosts two sections on one
    day of a semester in the same time slot.
    """
    meets = F.array_join(F.array_sort(F.array_distinct(day_letters("days"))), "")
    wanted = sections.withColumn("meets", meets).where((F.col("enrolled") > 0) & (F.col("meets") != ""))
    by_size = rooms.where(F.col("seats") > 0).groupBy("seats").count().orderBy("seats")
    sizes = [(x["seats"], x["count"]) for x in by_size.collect()]  # one row per number of seats
    counted = wanted.groupBy(*ALIKE).agg(F.count("*").alias("n"))
    choices = counted.groupBy(*SLOT).applyInArrow(lambda slot: _choose(slot, sizes), CHOICES)
    step = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("step")
    single = choices.select("*", step).select(
        *ALIKE, (F.col("first_section") + F.col("step")).alias("place"), "seats", (F.col("first_room") + F.col("step")).alias("room_place")
    )
    place = F.row_number().over(Window.partitionBy("seats").orderBy("hall", "room")).cast("long") - 1
    named = single.join(rooms.withColumn("room_place", place), ["seats", "room_place"]).select(*ALIKE, "place", "hall", "room", "seats")
    ranked = wanted.withColumn("place", F.row_number().over(Window.partitionBy(*ALIKE).orderBy(*order)).cast("long") - 1)
    return ranked.join(named, [*ALIKE, "place"], "left").select(*sections.columns, "hall", "room", "seats")
