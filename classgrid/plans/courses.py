"""Course-level analyses: cross-listed groups, an enrollment forecast, cycles and bundles of offerings, shifts of demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classgrid.operators.cleaning import P5, accept
from classgrid.operators.graph import connected_components
from classgrid.operators.levels import steady_levels
from classgrid.session import checkpoint_root
from classgrid.plans.lines import schedule
from classgrid.plans.sections import latest_versions, section_versions
from classgrid.plans.usage import sections
from classgrid.sources.tables import table

SLOT_KEYS = ("semester", "location", "days", "time_slot")


def cross_listed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course names taught together in one room and slot, grouped transitively over all semesters.

    Two names are linked when sections of both share a (semester, location,
    days, time slot). Each slot links its names to the slot's smallest name
    (a star, never all pairs), and the groups are the connected components
    of those links. ``group_id`` is a group's smallest name; only groups of
    two or more names appear.
    """
    names = sections(spark, data_dir).select(*SLOT_KEYS, "course_name").distinct()
    hubs = names.groupBy(*SLOT_KEYS).agg(F.min("course_name").alias("hub"))
    links = (
        names.join(hubs, list(SLOT_KEYS))
        .where(F.col("course_name") != F.col("hub"))
        .select(F.col("course_name").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )
    components = connected_components(links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("course_name"), F.col("component").alias("group_id"), "group_size"
    )


def enrollment_forecast(
    spark: SparkSession,
    data_dir: str,
    train_years: tuple[int, int] = (2005, 2024),
    test_years: tuple[int, int] = (2025, 2026),
    accuracy: int = 10000,
) -> DataFrame:
    """Predicted enrollment of the sections of recent terms, learned from earlier terms.

    Sections are the latest versions of each section, matched to the term
    calendar. The prediction is the course's median enrollment over the
    training terms, or the median of all training sections for a course not
    seen before. Medians resist the few exports with absurd enrollments,
    which a mean would chase; both come from mergeable quantile summaries
    (``accuracy`` bounds the rank error), so no course's values are ever
    gathered in one place. Test labels are never read.
    """
    latest = latest_versions(section_versions(schedule(spark, data_dir)))
    terms = table(spark, data_dir, "terms").select("semester_id", "year")
    # The course medians, the overall median and the test rows all read the
    # dated sections; checkpointing them computes the section table once.
    checkpoint_root(spark)
    dated = latest.join(terms, "semester_id").checkpoint(eager=True)
    train = dated.where(F.col("year").between(*train_years))
    test = dated.where(F.col("year").between(*test_years)).drop("enrolled", "capacity")
    median = F.percentile_approx("enrolled", 0.5, accuracy)
    by_course = train.groupBy("course_num").agg(median.alias("course_median"))
    overall = train.agg(median).scalar()
    guess = F.coalesce(F.col("course_median"), overall).cast("double")
    return test.join(by_course, "course_num", "left").select(
        "semester_id",
        "course_num",
        "location",
        "days",
        "time_slot",
        F.greatest(guess, F.lit(0.0)).alias("predicted"),
    )


def course_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which seasons each course is offered, the cycle of years it keeps to, and when it is due next.

    A course has a cycle if at least three gaps between offerings are known
    and three quarters of them are equal. The years of a course are at most
    those of the calendar, so they are compared within one row.
    """
    terms = table(spark, data_dir, "terms").select("semester_id", "season", "year")
    offered = accept(schedule(spark, data_dir), P5).select("semester_id", "course_num").distinct().join(terms, "semester_id")
    years = offered.groupBy("course_num", "season").agg(F.array_sort(F.collect_set("year")).alias("years"))
    gaps = F.transform(F.slice("years", F.lit(2), F.size("years")), lambda year, i: year - F.get("years", i))
    counted = years.withColumn("gaps", F.array_sort(gaps))
    # A gap that makes up three quarters is also the middle one.
    middle = F.get("gaps", F.floor(F.size("gaps") / 2).cast("int"))
    equal = F.size(F.array_remove("gaps", middle))
    cycle = F.when((F.size("gaps") >= 3) & (4 * equal <= F.size("gaps")), middle)
    last = F.element_at("years", -1)
    return counted.select(
        "course_num",
        "season",
        F.size("years").cast("bigint").alias("offerings"),
        last.alias("last_year"),
        cycle.alias("cycle_years"),
        (last + cycle).alias("next_year"),
    )


def _terms_until(offered: str, years: Column, included: bool) -> Column:
    """For each of ``years``, how many of the ``offered`` terms lie before it, or before its end if ``included``."""
    return F.transform(years, lambda year: F.struct(year.alias("year"), F.size(F.filter(offered, lambda x: x["year"] < year + int(included))).alias("n")))


def course_bundles(spark: SparkSession, data_dir: str, least_years: int = 5, least_terms: int = 4) -> DataFrame:
    """Sets of courses that were offered in exactly the same terms throughout a span of calendar years.

    A bundle has two courses or more, spans at least ``least_years`` and shares
    at least ``least_terms`` terms. A course that is offered nearly always
    therefore joins only others like it, not every bundle. Only the longest
    spans of a set of courses count: a bundle that keeps all its courses when
    its span grows by a year is left out. One row per course of a bundle, as a
    bundle may hold any number of them; ``from_year``, ``to_year`` and
    ``semester_ids``, the shared terms, identify it.
    """
    terms = table(spark, data_dir, "terms").select("year", "semester_id")
    calendar = terms.agg(F.array_sort(F.collect_set(F.struct("year", "semester_id")))).scalar()
    offered = accept(schedule(spark, data_dir), P5).select("semester_id", "course_num").distinct().join(terms, "semester_id")
    # A course holds at most one entry per term. Places in the calendar stand for terms, as every span repeats them.
    # Histories are small but grow two hundredfold below, so a fixed number of tasks keeps them from being merged into one.
    dealt = offered.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "course_num")
    histories = dealt.groupBy("course_num").agg(F.array_sort(F.collect_set(F.struct("year", "semester_id"))).alias("offered"))
    dated = histories.withColumn("calendar", calendar).select(
        "course_num",
        F.transform("offered", lambda x: F.array_position("calendar", x).cast("short")).alias("places"),
        *(_terms_until("offered", F.array_distinct("calendar.year"), last).alias(name) for name, last in (("starts", False), ("ends", True))),
    )
    starts = dated.select("course_num", "places", "ends", F.explode("starts").alias("start"))
    enough = lambda end: (end["year"] - F.col("start.year") >= least_years - 1) & (end["n"] - F.col("start.n") >= least_terms)
    spans = starts.select("course_num", "places", "start", F.explode(F.filter("ends", enough)).alias("end"))
    shared = spans.select(
        "course_num",
        F.col("start.year").alias("from_year"),
        F.col("end.year").alias("to_year"),
        F.slice("places", F.col("start.n") + 1, F.col("end.n") - F.col("start.n")).alias("places"),
    )
    bundle = ["from_year", "to_year", "places"]
    members = shared.join(shared.groupBy(*bundle).agg(F.count(F.lit(1)).alias("courses")).where("courses > 1"), bundle)
    # A longer span can only lose courses, so an equal number means the same courses.
    earlier = F.lag("courses").over(Window.partitionBy("course_num", "to_year").orderBy("from_year"))
    later = F.lead("courses").over(Window.partitionBy("course_num", "from_year").orderBy("to_year"))
    longest = members.withColumn("kept", F.coalesce(F.greatest(earlier, later), F.lit(0))).where("kept < courses").withColumn("calendar", calendar)
    semester_ids = F.transform("places", lambda place: F.get("calendar", place - 1)["semester_id"])
    return longest.select("from_year", "to_year", semester_ids.alias("semester_ids"), "courses", "course_num")


def enrollment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each course's enrollment history as steady levels, which show when demand moved for good.

    A course's enrollment is summed per term and split into runs of terms near
    one median; see :func:`classgrid.operators.levels.level_starts`. A single
    outlier never makes a level of its own.
    """
    latest = latest_versions(section_versions(schedule(spark, data_dir)))
    terms = table(spark, data_dir, "terms").select("semester_id", "starts_on")
    per_term = latest.groupBy("course_num", "semester_id").agg(F.sum("enrolled").alias("enrolled")).join(terms, "semester_id")
    history = F.array_sort(F.collect_list(F.struct("starts_on", "semester_id", "enrolled")))
    series = per_term.groupBy("course_num").agg(history.alias("history"))
    numbers = series.select("course_num", F.col("history.semester_id").alias("terms"), F.col("history.enrolled").alias("values"))
    level = steady_levels(numbers).select("course_num", "terms", F.explode("levels").alias("run"))
    return level.select(
        "course_num",
        "run.level_no",
        F.get("terms", F.col("run.first")).alias("from_semester_id"),
        F.get("terms", F.col("run.first") + F.col("run.n") - 1).alias("to_semester_id"),
        F.col("run.n").cast("bigint").alias("terms"),
        "run.level",
    )
