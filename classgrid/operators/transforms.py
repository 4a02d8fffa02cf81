"""Row-level transforms: split composite fields, expand weekday patterns, band sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classgrid.functions.bands import BAND_EDGES, size_band
from classgrid.functions.days import day_letters
from classgrid.functions.text import hall_of, piece, room_of, to_int

# A section is one distinct (semester, location, days, time slot, course name).
# Course number and enrollment are not part of it, so cross-listed numbers
# and revised enrollments of one class merge.
SECTION_KEYS = ("semester", "location", "days", "time_slot", "course_name")


def split_location(df: DataFrame, location: str = "location") -> DataFrame:
    """Adds ``hall`` and ``room``: the first two pieces of the location, trimmed.

    Further pieces are ignored (``'Pine 2 East'`` is hall ``Pine``, room ``2``);
    a location with one piece gets a null room.
    """
    return df.withColumns({"hall": hall_of(location), "room": room_of(location)})


def split_semester(df: DataFrame, semester: str = "semester") -> DataFrame:
    """Adds ``season`` and ``year``: the first two pieces of the semester, as written.

    The year stays text; a semester without a second piece gets a null year.
    """
    return df.withColumns({"season": piece(semester, 0), "year": piece(semester, 1)})


def parse_enrolled(df: DataFrame) -> DataFrame:
    """Replaces the ``enrolled`` text by its Int value (null when it is not an Int)."""
    return df.withColumn("enrolled", to_int("enrolled"))


def size_bands(
    df: DataFrame, edges: tuple[int, ...] = BAND_EDGES, zero: str = "top", enrolled: str = "enrolled"
) -> DataFrame:
    """Adds ``band``, the class-size band of ``enrolled`` (an integer column)."""
    return df.withColumn("band", size_band(enrolled, zero, edges))


def meetings(sections: DataFrame, keys: tuple[str, ...] = SECTION_KEYS) -> DataFrame:
    """One row per weekly meeting of each section: the section keys and ``day``.

    A section meeting ``MWF`` gives three rows; ``MM`` gives two Monday rows.
    """
    return sections.select(*keys, F.explode(day_letters("days")).alias("day"))


def expand_days(sections: DataFrame, keys: tuple[str, ...] = SECTION_KEYS) -> DataFrame:
    """One row per (section, day) it meets, with ``n`` the times the day occurs.

    ``sections`` has one row per section, so its days are counted within the
    row and no task has to hold the days of many sections.
    """
    letters = sections.select(*keys, F.explode(F.array(day_letters("days"))).alias("_letters"))
    times = F.transform(
        F.array_distinct("_letters"),
        lambda day: F.struct(day.alias("day"), F.size(F.filter("_letters", lambda x: x == day)).cast("bigint").alias("n")),
    )
    return letters.select(*keys, F.inline(times))
