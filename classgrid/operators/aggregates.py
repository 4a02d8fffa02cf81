"""Aggregations, the percent-of-group window and the metric sort.

Every operator here is a ``groupBy``/``agg`` over built-in aggregate
functions, so Spark pre-aggregates on the map side before each shuffle: a
hot room, semester or department is summed where it is read and never
lands whole in one task.

Extremes pick labels deterministically: among tied values the smallest label
(binary string order) wins, for both the minimum and the maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classgrid.functions.bands import BAND_LABELS
from classgrid.functions.text import piece
from classgrid.operators.transforms import SECTION_KEYS


def distinct_sections(lines: DataFrame, keys: tuple[str, ...] = SECTION_KEYS) -> DataFrame:
    """One row per distinct section with ``n_lines``, the lines that gave it.

    Keys compare as written: no trimming, case kept.
    """
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lines"))


def _meeting_count(days: DataFrame):
    # (section, day, n) rows carry their multiplicity; plain meeting rows count once each.
    return F.sum("n") if "n" in days.columns else F.count(F.lit(1))


def room_day_usage(days: DataFrame) -> DataFrame:
    """Meetings per (semester, day, location), from meeting rows or (section, day, n) rows."""
    return days.groupBy("semester", "day", "location").agg(_meeting_count(days).alias("meetings"))


def slot_usage(days: DataFrame) -> DataFrame:
    """Weekly meetings per (semester, time slot); ``MWF`` counts 3."""
    return days.groupBy("semester", "time_slot").agg(_meeting_count(days).alias("meetings"))


def season_slot_usage(slots: DataFrame) -> DataFrame:
    """Weekly meetings per (season, time slot), summed over all years of each season.

    The season is the first piece of the semester; an empty time slot is dropped.
    """
    return (
        slots.where(F.col("time_slot") != "")
        .withColumn("season", piece("semester", 0))
        .groupBy("season", "time_slot")
        .agg(F.sum("meetings").alias("meetings"))
    )


def band_histogram(df: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Lines per (group, band); bands without lines have no row."""
    return df.groupBy(*by, "band").agg(F.count(F.lit(1)).alias("n_lines"))


def percent_of_group(df: DataFrame, by: tuple[str, ...], count_col: str = "n_lines") -> DataFrame:
    """Adds ``pct = count * 100 div group total``, truncated.

    The window's partition is the whole group. A group's shares may sum to
    less than 100.
    """
    total = F.sum(count_col).over(Window.partitionBy(*by))
    return (
        df.withColumn("_total", total)
        .withColumn("pct", F.expr(f"`{count_col}` * 100 div _total"))
        .drop("_total")
    )


def band_shares(
    df: DataFrame,
    by: tuple[str, ...],
    labels: tuple[str, ...] = BAND_LABELS,
    weight: str | None = None,
) -> DataFrame:
    """Per group and band: ``n_lines`` and ``pct = n_lines * 100 div group total``.

    The band set is fixed, so one aggregation per group counts every band at
    once and the shares need no second shuffle or window: the plan has a
    single exchange, after map-side partial counts. Output rows stay
    partitioned by ``by``, so a later grouping on ``by`` plus other columns
    adds no exchange either. ``weight`` names a column of pre-aggregated line
    counts; without it every row counts once.
    """
    w = F.lit(1) if weight is None else F.col(weight)
    band = F.col("band")
    counts = [F.sum(F.when(band == b, w).otherwise(0)).cast("bigint").alias(f"_n{i}") for i, b in enumerate(labels)]
    wide = df.groupBy(*by).agg(F.sum(F.when(band.isNotNull(), w).otherwise(0)).alias("_total"), *counts)
    per_band = F.array(
        *[F.struct(F.lit(b).alias("band"), F.col(f"_n{i}").alias("n_lines")) for i, b in enumerate(labels)]
    )
    return (
        wide.select(*by, "_total", F.inline(per_band))
        .where(F.col("n_lines") > 0)
        .select(*by, "band", "n_lines", F.expr("n_lines * 100 div _total").alias("pct"))
    )


def room_utilization(lines: DataFrame, min_lines: int = 10) -> DataFrame:
    """Per (hall, room): lines, enrollment sum and peak, and utilization.

    ``utilization = enrolled_sum * 100 div (max(enrolled_peak, 1) * n_lines)``
    in 64-bit arithmetic, truncated toward zero: the room's mean enrollment
    relative to its own peak. Rooms with fewer than ``min_lines`` lines are
    dropped.
    """
    agg = lines.groupBy("hall", "room").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("enrolled").cast("bigint").alias("enrolled_sum"),
        F.max("enrolled").alias("enrolled_peak"),
    )
    return utilization_of(agg, min_lines)


def utilization_of(rooms: DataFrame, min_lines: int = 10) -> DataFrame:
    """Adds ``utilization`` to per-room ``n_lines, enrolled_sum, enrolled_peak`` rows with enough lines."""
    return rooms.where(F.col("n_lines") >= min_lines).withColumn(
        "utilization",
        F.expr("enrolled_sum * 100 div (greatest(enrolled_peak, 1) * n_lines)"),
    )


def collapse_ties(df: DataFrame, by: tuple[str, ...], value: str, label: str) -> DataFrame:
    """One row per (group, value) carrying the smallest label."""
    return df.groupBy(*by, value).agg(F.min(label).alias(label))


def extremes_summary(
    df: DataFrame,
    by: tuple[str, ...],
    value: str,
    label: str,
    avg_over: str = "distinct",
) -> DataFrame:
    """Per group: least and greatest value with their smallest labels, and a truncated mean.

    ``avg_over='distinct'`` averages the distinct values of the group, the
    reports' default (values 1, 1, 1 and 4 average to 2);
    ``avg_over='rows'`` is the ordinary mean (1 for the same values).
    Returns ``*by, min_value, min_label, max_value, max_label, avg_value``.
    """
    if avg_over == "distinct":
        base = collapse_ties(df, by, value, label)
    elif avg_over == "rows":
        base = df
    else:
        raise ValueError(f"avg_over must be 'distinct' or 'rows', not {avg_over!r}")
    v = F.col(value).cast("bigint")
    lab = F.col(label)
    agg = base.groupBy(*by).agg(
        F.min(F.struct(v.alias("v"), lab.alias("l"))).alias("_lo"),
        F.min(F.struct((-v).alias("v"), lab.alias("l"))).alias("_hi"),
        F.sum(v).alias("_sum"),
        F.count(v).alias("_n"),
    )
    return agg.select(
        *by,
        F.col("_lo.v").alias("min_value"),
        F.col("_lo.l").alias("min_label"),
        (-F.col("_hi.v")).alias("max_value"),
        F.col("_hi.l").alias("max_label"),
        F.expr("_sum div _n").alias("avg_value"),
    )


def sort_by_metric(df: DataFrame, by: tuple[str, ...], value: str, label: str) -> DataFrame:
    """Orders by group, then metric ascending, then label; ties are kept."""
    return df.orderBy(*by, value, label)
