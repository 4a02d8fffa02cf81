"""Usage queries over sections: meetings per room and slot, size bands, utilization.

Each query is one lazy plan: scan, parse, clean, then aggregations whose
partial (map-side) halves shrink the data before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classgrid.functions.days import day_letters
from classgrid.functions.text import has_piece
from classgrid.functions.times import clock_text, slot_minutes
from classgrid.operators import aggregates as A
from classgrid.operators.cleaning import P1, P2, P4, accept
from classgrid.operators.transforms import expand_days, meetings, parse_enrolled, size_bands, split_location, split_semester
from classgrid.plans.lines import dept, dept_raw, schedule, schedule_raw
from classgrid.plans.reports import p3_room_lines, p4_band_lines, p5_band_lines
from classgrid.session import work_path
from classgrid.sources.tables import table


def sections(spark: SparkSession, data_dir: str, profile=P1) -> DataFrame:
    """Distinct sections of the lines a profile accepts."""
    return A.distinct_sections(accept(schedule(spark, data_dir), profile))


def distinct_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (semester, location, days, time slot, course name) of daily-profile lines, with ``n_lines``."""
    return sections(spark, data_dir, P1)


def expand_meeting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct section with every day its weekday pattern meets, and how often."""
    return expand_days(sections(spark, data_dir, P1))


def room_day_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meetings per semester, weekday and room over distinct sections."""
    return A.room_day_usage(meetings(sections(spark, data_dir, P1)))


def slot_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly meetings per semester and time slot over distinct seasonal-profile sections."""
    return A.slot_usage(meetings(sections(spark, data_dir, P2)))


def season_slot_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly time-slot meetings summed over all years of each season."""
    return A.season_slot_usage(slot_usage(spark, data_dir))


def semester_slot_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per semester, the least and most used time slots and the mean of distinct usage values."""
    slots = slot_usage(spark, data_dir).where(F.col("time_slot") != "")
    return A.extremes_summary(slots, ("semester",), "meetings", "time_slot")


def top_rooms_per_semester(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest rooms of each semester by weekly meetings; ties at the k-th place all appear.

    ``rank`` is 1 plus the number of the semester's rooms with more meetings.
    The rank filter lets Spark keep only the top rows per semester in each
    task before the window's shuffle completes.
    """
    per_room = room_day_usage(spark, data_dir).groupBy("semester", "location").agg(
        F.sum("meetings").alias("meetings")
    )
    rank = F.rank().over(Window.partitionBy("semester").orderBy(F.col("meetings").desc()))
    return per_room.withColumn("rank", rank).where(F.col("rank") <= k)


def room_slot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms booked by two or more different courses in one semester, weekday and time slot.

    Course names are gathered as a set, deduplicated inside each task before
    the shuffle, so a slot's list never holds more than its distinct names,
    which is exactly what the result row carries.
    """
    slot_keys = ("semester", "location", "day", "time_slot")
    grouped = meetings(sections(spark, data_dir, P1)).groupBy(*slot_keys).agg(
        F.array_sort(F.collect_set("course_name")).alias("course_names")
    )
    return grouped.select(*slot_keys, F.size("course_names").cast("bigint").alias("n_courses"), "course_names").where(
        F.col("n_courses") >= 2
    )


def department_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departmental lines per department and size band."""
    return A.band_histogram(p4_band_lines(dept_raw(spark, data_dir)), ("department",))


def year_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule lines of the yearly profile per year and size band."""
    return A.band_histogram(p5_band_lines(schedule_raw(spark, data_dir)), ("year",))


def room_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room with ten or more hall-profile lines: enrollment relative to the room's peak."""
    return A.room_utilization(p3_room_lines(schedule_raw(spark, data_dir)))


def department_year_size_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department and year, the share of sections in each size band; ties kept."""
    lines = accept(dept(spark, data_dir), P4).where(has_piece("semester", 1))
    banded = size_bands(parse_enrolled(split_semester(lines)))
    return A.band_shares(banded, ("department", "year")).select("department", "year", "band", "pct")


def approx_distinct_rooms_per_semester(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct locations per semester (HyperLogLog++ sketch, ``rsd`` relative error).

    The sketches merge map-side, so the estimate costs one small shuffle
    whatever the number of lines. An ``rsd`` of 1% keeps every semester well
    within 5% of its exact count.
    """
    kept = accept(schedule(spark, data_dir), P1)
    return kept.groupBy("semester").agg(
        F.approx_count_distinct("location", rsd).cast("double").alias("approx_rooms")
    )


def approx_enrollment_quantiles_by_department(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Median and 90th percentile of class size per department from mergeable quantile summaries.

    ``accuracy`` bounds the rank error at ``n_lines / accuracy``.
    """
    lines = p4_band_lines(dept_raw(spark, data_dir))
    q = F.percentile_approx("enrolled", [0.5, 0.9], accuracy)
    agg = lines.groupBy("department").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q"))
    return agg.select("department", "n_lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_locations(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Locations carrying at least ``share`` of all weekly meetings, with their meetings.

    Locations are few next to lines, so after map-side partial sums the exact
    per-location totals cost less than a sketch; the grand total is a scalar
    subquery over the same totals, not a join. The counts returned are exact,
    well inside any error allowance.
    """
    per_location = room_day_usage(spark, data_dir).groupBy("location").agg(
        F.sum("meetings").alias("meetings")
    )
    total = per_location.agg(F.sum("meetings")).scalar()
    return per_location.where(F.col("meetings") >= total * F.lit(share))


def peak_rooms_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per semester and weekday: the most rooms in use at one moment, when that is first so, and all minutes in use.

    Only slots written as clock times count. Each meeting adds the part of
    its slot that earlier ones of the same room leave free, so overlapping
    meetings use a room once. The parts become one change in rooms per
    minute, at most 1,440 rows a day, before the running total.
    """
    kept = accept(schedule(spark, data_dir), P1).withColumn("slot", slot_minutes("time_slot")).where(F.col("slot").isNotNull())
    day = F.explode(F.array_distinct(day_letters("days"))).alias("day")
    used = kept.select("semester", "location", "slot.start", "slot.end", day).distinct()
    earlier = (
        Window.partitionBy("semester", "day", "location")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    free_from = F.greatest("start", F.max("end").over(earlier))
    changes = F.array(
        F.struct(F.col("free_from").alias("minute"), F.lit(1).alias("rooms")),
        F.struct(F.col("end").alias("minute"), F.lit(-1).alias("rooms")),
    )
    per_minute = (
        used.withColumn("free_from", free_from)
        .where(F.col("free_from") < F.col("end"))
        .select("semester", "day", F.inline(changes))
        .groupBy("semester", "day", "minute")
        .agg(F.sum("rooms").alias("change"))
    )
    so_far = Window.partitionBy("semester", "day").orderBy("minute")
    peak = F.max(F.struct(F.col("in_use"), (-F.col("minute")).alias("before")))
    return (
        per_minute.withColumn("in_use", F.sum("change").over(so_far))
        .groupBy("semester", "day")
        .agg(peak.alias("peak"), F.sum(-F.col("change") * F.col("minute")).alias("room_minutes"))
        .select(
            "semester",
            "day",
            F.col("peak.in_use").alias("peak_rooms"),
            clock_text(-F.col("peak.before")).alias("peak_start"),
            "room_minutes",
        )
    )


def store_room_summaries(spark: SparkSession, data_dir: str, path: str, log_size: int = 14) -> None:
    """Store one mergeable sketch of the rooms in use per hall and term.

    Sketches of up to ``2 ** log_size`` slots estimate within about one per
    cent; those of a few hundred rooms are all but exact.
    """
    kept = split_location(accept(schedule(spark, data_dir), P1))
    kept.groupBy("hall", "semester_id").agg(F.hll_sketch_agg("room", log_size).alias("rooms")).write.parquet(path)


def rooms_in_spans(summaries: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct rooms of each hall in every range of terms, merged from stored summaries.

    Per first term, a hall's summaries are merged in order, each once; a last
    term without lines has the number of the one before.
    """
    calendar = terms.agg(F.array_sort(F.collect_list(F.struct("starts_on", "semester_id"))).alias("terms")).select(F.posexplode("terms").alias("place", "term"))
    calendar = calendar.select("place", "term.semester_id")
    numbered = summaries.join(calendar, "semester_id").select("hall", "rooms", "place")
    started = numbered.withColumn("start", F.explode(F.sequence(F.lit(0), "place")))
    onward = Window.partitionBy("hall", "start").orderBy("place")
    merged = F.hll_sketch_estimate(F.hll_union_agg("rooms").over(onward.rowsBetween(Window.unboundedPreceding, 0)))
    until = F.coalesce(F.lead("place").over(onward), terms.agg(F.count("*").cast("int")).scalar()) - 1
    spans = started.select("hall", "start", "place", merged.cast("double").alias("approx_rooms"), until.alias("until"))
    each = spans.select("hall", "start", "approx_rooms", F.explode(F.sequence("place", "until")).alias("stop"))
    first = calendar.select(F.col("place").alias("start"), F.col("semester_id").alias("from_semester_id"))
    last = calendar.select(F.col("place").alias("stop"), F.col("semester_id").alias("to_semester_id"))
    return each.join(first, "start").join(last, "stop").select("hall", "from_semester_id", "to_semester_id", "approx_rooms")


def distinct_rooms_any_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct rooms of each hall over every range of terms, from summaries stored once per hall and term."""
    path = work_path(spark, "room-summaries")
    store_room_summaries(spark, data_dir, path)
    return rooms_in_spans(spark.read.parquet(path), table(spark, data_dir, "terms"))
