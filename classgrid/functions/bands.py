"""Class-size bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from classgrid.functions.text import col_

# Lower edges of the class-size bands; each band runs to one below the next edge.
BAND_EDGES = (20, 60, 100, 140, 180, 220)


# Labels of the default bands, smallest first, as the reports write them.
BAND_LABELS = ("000-019", "020-059", "060-099", "100-139", "140-179", "180-219", "220-Inf")


def band_labels(edges: tuple[int, ...] = BAND_EDGES) -> tuple[str, ...]:
    """Labels of the bands the edges cut: zero-padded ``low-high``, the last ``low-Inf``."""
    if tuple(edges) == BAND_EDGES:
        return BAND_LABELS
    lows = (0, *edges)
    labels = [f"{lo:03d}-{hi - 1:03d}" for lo, hi in zip(lows, edges)]
    return (*labels, f"{edges[-1]:03d}-Inf")


def size_band(enrolled: Column | str, zero: str = "top", edges: tuple[int, ...] = BAND_EDGES) -> Column:
    """The band label of an enrollment; negative enrollments get null.

    Lower edges are inclusive. ``zero='top'``, the reports' default, puts an
    empty section in the top band: zero is not a positive size, so it falls
    past every bounded band; ``zero='lowest'`` puts it in the lowest band.
    """
    if zero not in ("top", "lowest"):
        raise ValueError(f"zero must be 'top' or 'lowest', not {zero!r}")
    labels = band_labels(edges)
    e = col_(enrolled)
    expr = F.when(e < 0, F.lit(None).cast("string"))
    expr = expr.when(e == 0, F.lit(labels[-1] if zero == "top" else labels[0]))
    for edge, label in zip(edges, labels):
        expr = expr.when(e < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
