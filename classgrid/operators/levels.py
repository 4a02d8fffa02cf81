"""Split number series into runs that stay near one level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SHORTEST_RUN = 3
SHIFT_COST = 5  # in typical changes from one value to the next
SERIES_AT_ONCE = 500
LEVELS = "level_no int, first int, n int, level double"


def level_starts(series: np.ndarray) -> np.ndarray:
    """For each row of ``series`` (integers), which values start a new run of the cheapest split.

    A split costs the distances of all values from their run's median, and for
    every run after the first ``SHIFT_COST`` times the median change from one
    value to the next (the lower of two middle ones). Runs have at least
    ``SHORTEST_RUN`` values. Of equal splits the one with the fewest runs
    counts, then the one whose runs start earliest.
    """
    m, n = series.shape
    starts = np.zeros((m, n), bool)
    starts[:, :1] = True
    if n < 2 * SHORTEST_RUN:
        return starts
    shift = SHIFT_COST * np.sort(np.abs(np.diff(series)))[:, (n - 2) // 2]
    # Costs carry the number of runs in their last digits, so one comparison settles both.
    unit = n
    spread = np.zeros((n + 1, m, n), np.int64)
    for length in range(SHORTEST_RUN, n + 1):
        ordered = np.sort(np.lib.stride_tricks.sliding_window_view(series, length, axis=1))
        spread[length, :, : n - length + 1] = ordered[..., (length + 1) // 2 :].sum(axis=-1) - ordered[..., : length // 2].sum(axis=-1)
    best, following = np.zeros((m, n + 1), np.int64), np.full((m, n + 1), n)
    for i in range(n - SHORTEST_RUN, -1, -1):
        ends = [j for j in range(i + SHORTEST_RUN, n + 1) if j == n or n - j >= SHORTEST_RUN]
        costs = np.stack([spread[j - i, :, i] * unit + (best[:, j] + shift * unit + 1 if j < n else 0) for j in ends], axis=1)
        chosen = costs.argmin(axis=1)
        best[:, i], following[:, i] = costs[np.arange(m), chosen], np.array(ends)[chosen]
    at, rows = following[:, 0], np.arange(m)
    while len(rows := rows[at[rows] < n]):
        starts[rows, at[rows]] = True
        at = np.where(at < n, following[np.arange(m), at], n)
    return starts


def steady_levels(series: DataFrame, values: str = "values") -> DataFrame:
    """``series`` with ``levels``: the runs of each ``values`` array as (``level_no``, ``first`` place from 0, ``n``, ``level``).

    ``level`` is the run's median, the mean of two middle ones. Arrays are
    taken whole, so they should be short, such as one value per term.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(values).to_pylist()
            sizes, levels = np.array([len(x) for x in rows]), [[] for _ in rows]
            for size in np.unique(sizes[sizes > 0]):
                same = np.flatnonzero(sizes == size)
                for part in np.split(same, range(SERIES_AT_ONCE, len(same), SERIES_AT_ONCE)):
                    numbers = np.array([rows[i] for i in part], np.int64)
                    for i, x, begins in zip(part, numbers, level_starts(numbers), strict=True):
                        cuts = [*np.flatnonzero(begins).tolist(), len(x)]
                        levels[i] = [(k, a, b - a, float(np.median(x[a:b]))) for k, (a, b) in enumerate(zip(cuts, cuts[1:]), start=1)]
            kind = pa.list_(pa.struct([("level_no", pa.int32()), ("first", pa.int32()), ("n", pa.int32()), ("level", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(levels, kind)], [*batch.schema.names, "levels"])

    fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in series.schema)
    return series.mapInArrow(split, f"{fields}, levels array<struct<{', '.join(x.replace(' ', ': ') for x in LEVELS.split(', '))}>>")
