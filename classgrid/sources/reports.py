"""Report folders: results stored as ``key<TAB>value`` text lines.

Keys and values pack several columns with a separator; numbers are
zero-padded so that stored lines sort like the numbers they hold. Writing
fails when the folder exists, so a finished report is never overwritten by
accident. Reading a folder back gives typed columns again, so a stored result
can feed later analyses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classgrid.functions.text import is_int
from classgrid.operators.aggregates import sort_by_metric


@dataclass(frozen=True)
class ReportLayout:
    """How a report's columns are packed into one text line.

    ``widths`` maps each numeric column to the zero-padded width it is
    written with; every other column is written as text. ``order`` is the
    (group, metric, label) order the stored lines are listed in.
    """

    key_columns: tuple[str, ...]
    key_sep: str
    value_columns: tuple[str, ...]
    value_sep: str
    widths: dict
    order: tuple[tuple[str, ...], str, str]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key_columns + self.value_columns


_SUMMARY = ("min_value", "min_label", "max_value", "max_label", "avg_value")
_SUMMARY_WIDTHS = {"min_value": 4, "max_value": 4, "avg_value": 4}

# The stored layout of each report.
LAYOUTS = {
    "daily": ReportLayout(
        ("semester", "day"), "~", _SUMMARY, "~", _SUMMARY_WIDTHS, (("semester", "day"), "min_value", "min_label")
    ),
    "seasonal": ReportLayout(("season",), "~", _SUMMARY, "~", _SUMMARY_WIDTHS, (("season",), "min_value", "min_label")),
    "hall": ReportLayout(("hall",), "~", _SUMMARY, "_", _SUMMARY_WIDTHS, (("hall",), "min_value", "min_label")),
    "department": ReportLayout(
        ("department", "pct"), "~", ("band",), "~", {"pct": 3}, (("department",), "pct", "band")
    ),
    "yearly": ReportLayout(("year", "band"), "~", ("pct",), "~", {"pct": 3}, (("year",), "pct", "band")),
}


def _layout(layout: str | ReportLayout) -> ReportLayout:
    return LAYOUTS[layout] if isinstance(layout, str) else layout


def _packed(names: tuple[str, ...], sep: str, widths: dict) -> Column:
    parts = []
    for name in names:
        if name in widths:
            parts.append(F.format_string(f"%0{widths[name]}d", F.col(name)))
        else:
            parts.append(F.col(name))
    return F.concat_ws(sep, *parts)


def report_line(layout: str | ReportLayout) -> Column:
    """The text line of one report row: packed key, a TAB, packed value."""
    lay = _layout(layout)
    return F.concat(
        _packed(lay.key_columns, lay.key_sep, lay.widths),
        F.lit("\t"),
        _packed(lay.value_columns, lay.value_sep, lay.widths),
    )


def report_lines(report: DataFrame, layout: str | ReportLayout, sort: bool = True) -> DataFrame:
    """One ``line`` per report row.

    With ``sort`` the lines come in the layout's order: by group, then metric
    ascending, then label, ties kept. Reports hold one row per group and
    metric, so this final sort works on a small result.
    """
    lay = _layout(layout)
    out = report
    if sort:
        by, value, label = lay.order
        out = sort_by_metric(out, by, value, label)
    return out.select(report_line(lay).alias("line"))


def write_report(report: DataFrame, path: str, layout: str | ReportLayout) -> None:
    """Write a report as text lines; fails if ``path`` exists."""
    report_lines(report, layout).write.mode("errorifexists").text(path)


def parse_report_lines(lines: DataFrame, layout: str | ReportLayout) -> DataFrame:
    """Typed rows from report text lines in column ``value``.

    A line is dropped unless it has exactly one TAB, its key and value split
    into exactly the layout's number of pieces and every numeric piece is an
    Int. Numeric columns come back as ``bigint``.
    """
    lay = _layout(layout)
    halves = F.split(F.col("value"), "\t", -1)
    key = F.split(F.get(halves, 0), _quote(lay.key_sep), -1)
    val = F.split(F.get(halves, 1), _quote(lay.value_sep), -1)
    staged = lines.select(F.explode(F.array(F.struct(halves.alias("h"), key.alias("k"), val.alias("v")))).alias("p"))
    ok = (F.size("p.h") == 2) & (F.size("p.k") == len(lay.key_columns)) & (F.size("p.v") == len(lay.value_columns))
    cols = []
    for i, name in enumerate(lay.key_columns):
        cols.append((name, F.get(F.col("p.k"), i)))
    for i, name in enumerate(lay.value_columns):
        cols.append((name, F.get(F.col("p.v"), i)))
    for name, c in cols:
        if name in lay.widths:
            ok = ok & is_int(c)
    return staged.where(ok).select(
        *[(c.cast("bigint") if name in lay.widths else c).alias(name) for name, c in cols]
    )


def read_report(spark: SparkSession, path: str, layout: str | ReportLayout) -> DataFrame:
    """Load a report folder back into typed columns; only a newline ends a line, so labels may hold a carriage return."""
    return parse_report_lines(spark.read.text(path, lineSep="\n"), layout)


def _quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
