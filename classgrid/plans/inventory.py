"""Room inventory queries: schedules matched against the inventoried rooms.

Schedule lines are always reduced per room (or per room and enrollment)
before they meet the inventory, so a join never sees more than one row per
room and value, and a hot room is pre-counted inside each task. The
inventory side is small; Spark's planner broadcasts it after checking its
size, and adaptive execution falls back to a shuffled join if it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from classgrid.functions.bands import BAND_EDGES
from classgrid.functions.days import day_letters
from classgrid.functions.text import canonical_text, hall_of, room_of, words
from classgrid.operators.cleaning import P3, P5, Profile, accept
from classgrid.operators.transforms import split_location
from classgrid.plans.lines import schedule
from classgrid.plans.sections import latest_versions, section_versions
from classgrid.plans.usage import room_day_usage
from classgrid.sources.tables import table


def _rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "rooms")


def _enrollment_against_seats(spark: SparkSession, data_dir: str, keys: list[str], profile: Profile) -> DataFrame:
    """Lines accepted under ``profile`` counted per ``keys`` and enrollment, joined to each room's greatest known seats."""
    lines = split_location(accept(schedule(spark, data_dir), profile)).withColumn(
        "enrolled", F.col("enrolled").try_cast("int")
    )
    per_value = lines.groupBy(*keys, "enrolled").agg(F.count(F.lit(1)).alias("n"))
    seats = (
        _rooms(spark, data_dir)
        .where(F.col("seats").isNotNull())
        .groupBy("hall", "room")
        .agg(F.max("seats").alias("seats"))
    )
    return per_value.join(seats, ["hall", "room"])


def _over_seats(n: str = "n"):
    return F.sum(F.when(F.col("enrolled") > F.col("seats"), F.col(n)).otherwise(0))


def room_seat_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inventoried room with known seats: sections hosted, how many exceeded the seats, peak enrollment.

    A room listed twice takes its greatest known seat count.
    """
    joined = _enrollment_against_seats(spark, data_dir, ["hall", "room"], P5)
    return joined.groupBy("hall", "room", "seats").agg(
        F.sum("n").alias("n_lines"),
        _over_seats().alias("n_over"),
        F.max("enrolled").alias("peak_enrolled"),
    )


def room_capacity_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per semester and inventoried room: hall-profile lines whose enrollment exceeds the room's seats, and their share.

    Ranks rooms by overflow within a term (``overflow_rank`` 1 is the room with
    the greatest share of over-full sections; equal shares share a rank) so a
    planner can see which rooms are too small for what they host. Seats are the
    room's greatest listing, as in ``room_seat_fit``.
    """
    joined = _enrollment_against_seats(spark, data_dir, ["semester", "hall", "room"], P3)
    per_room = joined.groupBy("semester", "hall", "room", "seats").agg(
        F.sum("n").alias("n_lines"), _over_seats().alias("n_over")
    )
    share = per_room.withColumn("over_share", F.col("n_over") / F.col("n_lines"))
    by_term = Window.partitionBy("semester").orderBy(F.col("over_share").desc())
    return share.withColumn("overflow_rank", F.dense_rank().over(by_term))


def rooms_missing_from_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms named by hall-profile lines that the inventory does not list, with their line counts.

    Hall and room compare exactly: case-sensitive, no Unicode normalization.
    """
    lines = accept(schedule(spark, data_dir), P3)
    used = lines.groupBy(hall_of("location").alias("hall"), room_of("location").alias("room")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    listed = _rooms(spark, data_dir).select("hall", "room")
    return used.join(listed, ["hall", "room"], "left_anti")


def duplicate_room_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms the inventory lists more than once, with their record ids and seat range."""
    grouped = _rooms(spark, data_dir).groupBy("hall", "room").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.array_sort(F.collect_list("room_id")).alias("room_ids"),
        F.min("seats").alias("min_seats"),
        F.max("seats").alias("max_seats"),
    )
    return grouped.where(F.col("n_listings") >= 2)


def idle_rooms_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each term, the inventoried rooms where no section meets on any weekday.

    Each inventoried room gathers the set of terms it was used in (at most
    one entry per term of the calendar) and expands to the calendar's terms
    missing from that set. The calendar's term ids come from a scalar
    subquery; the calendar holds four terms a year, so that array stays
    small however many lines arrive. No pairing of rows with rows is built.
    """
    terms = table(spark, data_dir, "terms").select("semester_id", "semester")
    all_terms = terms.agg(F.array_sort(F.collect_set("semester_id"))).scalar()
    used = (
        room_day_usage(spark, data_dir)
        .select("semester", hall_of("location").alias("hall"), room_of("location").alias("room"))
        .distinct()
        .join(terms, "semester")
        .groupBy("hall", "room")
        .agg(F.collect_set("semester_id").alias("used_terms"))
    )
    rooms = _rooms(spark, data_dir).select("hall", "room").distinct()
    idle = rooms.join(used, ["hall", "room"], "left").select(
        "hall",
        "room",
        F.explode(
            F.array_except(all_terms, F.coalesce(F.col("used_terms"), F.array().cast("array<string>")))
        ).alias("semester_id"),
    )
    return idle.select("semester_id", "hall", "room")


def hall_day_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per semester, weekday and hall: meetings, rooms in use and the share of listed rooms in use.

    Meetings are those of the daily room usage (distinct sections, one per
    meeting day). ``rooms_in_use`` counts the hall's (hall, room) pairs with
    a meeting that day; ``listed_in_use`` those of them the inventory lists;
    ``rooms_listed`` the hall's distinct inventoried rooms (null when the
    inventory does not know the hall) and ``share_in_use`` is
    ``listed_in_use / rooms_listed``. Meetings are reduced per room before
    they meet the inventory.
    """
    usage = room_day_usage(spark, data_dir)
    per_room = usage.groupBy(
        "semester", "day", hall_of("location").alias("hall"), room_of("location").alias("room")
    ).agg(F.sum("meetings").alias("meetings"))
    inventory = _rooms(spark, data_dir).select("hall", "room").distinct()
    marked = per_room.join(inventory.withColumn("listed", F.lit(True)), ["hall", "room"], "left")
    per_hall = marked.groupBy("semester", "day", "hall").agg(
        F.sum("meetings").alias("meetings"),
        F.count(F.lit(1)).alias("rooms_in_use"),
        F.count_if(F.coalesce(F.col("listed"), F.lit(False))).alias("listed_in_use"),
    )
    listed = inventory.groupBy("hall").agg(F.count(F.lit(1)).alias("rooms_listed"))
    return per_hall.join(listed, "hall", "left").select(
        "semester",
        "day",
        "hall",
        "meetings",
        "rooms_in_use",
        "listed_in_use",
        "rooms_listed",
        (F.col("listed_in_use") / F.col("rooms_listed")).alias("share_in_use"),
    )


def room_size_shortage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term, weekday, time slot and room size: sections that need such a room against the rooms there are.

    Sizes are the lower edges of the size bands. ``sections`` and ``rooms``
    include all larger sizes, and ``shortage`` is how many sections are left
    without a room. Seats are the room's greatest known count in that term.
    """
    sizes = (1, *BAND_EDGES)

    def per_size(column: str, name: str):
        return F.inline(
            F.array(*[F.struct(F.lit(size).alias("min_seats"), F.col(f"{column}_{size}").alias(name)) for size in sizes])
        )

    def at_least(column: str) -> list:
        return [F.count_if(F.col(column) >= size).alias(f"{column}_{size}") for size in sizes]

    latest = latest_versions(section_versions(schedule(spark, data_dir)))
    meeting = latest.select("semester_id", "time_slot", "enrolled", F.explode(F.array_distinct(day_letters("days"))).alias("day"))
    keys = ("semester_id", "day", "time_slot")
    needed = meeting.groupBy(*keys).agg(*at_least("enrolled")).select(*keys, per_size("enrolled", "sections"))
    seats = table(spark, data_dir, "room_term_seats").groupBy("semester_id", "hall", "room").agg(F.max("seats").alias("seats"))
    available = seats.groupBy("semester_id").agg(*at_least("seats")).select("semester_id", per_size("seats", "rooms"))
    rooms = F.coalesce("rooms", F.lit(0).cast("bigint"))
    return (
        needed.where(F.col("sections") > 0)
        .join(available, ["semester_id", "min_seats"], "left")
        .select(
            *keys,
            "min_seats",
            "sections",
            rooms.alias("rooms"),
            F.greatest(F.col("sections") - rooms, F.lit(0).cast("bigint")).alias("shortage"),
        )
    )


def match_locations_to_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a location in the schedules with the inventoried room it means, if any.

    The first two words of a location are compared with hall and room,
    without regard to case, spacing and composed or decomposed accents.
    Lines are counted per spelling first, so only distinct spellings are
    normalized and joined. A room listed twice gives its smallest id.
    """
    lines = schedule(spark, data_dir).where(F.col("n_fields") >= 3)
    spellings = lines.groupBy("location").agg(F.count(F.lit(1)).alias("n_lines"))
    named = spellings.withColumn("_words", words(canonical_text("location")))
    listed = (
        _rooms(spark, data_dir)
        .select("room_id", "hall", "room", words(canonical_text("hall")).alias("_hall"), words(canonical_text("room")).alias("_room"))
        .where((F.size("_hall") == 1) & (F.size("_room") == 1))
        .groupBy(F.get("_hall", F.lit(0)).alias("_hall"), F.get("_room", F.lit(0)).alias("_room"))
        .agg(F.min(F.struct("room_id", "hall", "room")).alias("_listing"))
    )
    return (
        named.withColumns({"_hall": F.get("_words", F.lit(0)), "_room": F.get("_words", F.lit(1))})
        .join(listed, ["_hall", "_room"], "left")
        .select("location", "n_lines", "_listing.room_id", "_listing.hall", "_listing.room")
    )


def seats_as_of_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every room's last known seats in every term, also where the term's own record is missing or lacks them.

    ``as_of_semester_id`` is the term the number comes from; both are null
    before a room's first known seats. A room gathers at most one number per
    term of the calendar, so each term looks its number up within the row.
    """
    terms = table(spark, data_dir, "terms").select("semester_id", "starts_on")
    calendar = terms.agg(F.array_sort(F.collect_list(F.struct("starts_on", "semester_id")))).scalar()
    records = table(spark, data_dir, "room_term_seats").join(terms, "semester_id")
    per_term = records.groupBy("hall", "room", "starts_on", "semester_id").agg(F.max("seats").alias("seats"))
    number = F.when(F.col("seats").isNotNull(), F.struct("starts_on", "semester_id", "seats"))
    known = per_term.groupBy("hall", "room").agg(F.collect_list(number).alias("known"))
    each = known.select("hall", "room", "known", F.explode(calendar).alias("term"))
    so_far = F.filter("known", lambda x: F.struct(x["starts_on"].alias("starts_on"), x["semester_id"].alias("semester_id")) <= F.col("term"))
    return each.withColumn("latest", F.array_max(so_far)).select(
        "term.semester_id", "hall", "room", "latest.seats", F.col("latest.semester_id").alias("as_of_semester_id")
    )
