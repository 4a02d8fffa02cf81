"""Steady levels against trying every split, and the shifts of invented courses."""

from __future__ import annotations

import random
from statistics import median, median_low

import numpy as np
import pytest

from classgrid.operators.levels import level_starts
from classgrid.plans import courses


def splits(n: int, start: int = 0):
    """All ways to cut ``start .. n`` into runs of at least three values, as lists of starts."""
    yield [start]
    for cut in range(start + 3, n - 2):
        for rest in splits(n, cut):
            yield [start, *rest]


def best_split(values: list[int]) -> list[int]:
    shift = 5 * median_low([abs(b - a) for a, b in zip(values, values[1:])]) if len(values) > 1 else 0

    def cost(starts: list[int]) -> tuple:
        runs = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
        return sum(abs(x - median(run)) for run in runs for x in run) + shift * (len(runs) - 1), len(runs), starts

    return min(splits(len(values)), key=cost) if len(values) >= 6 else [0]


@pytest.mark.parametrize("n", [1, 2, 5, 6, 7, 9, 14])
def test_equals_trying_every_split(n):
    draw = random.Random(n)
    series = [[draw.choice([draw.randrange(6), draw.randrange(100), 40]) for _ in range(n)] for _ in range(60)]
    found = [np.flatnonzero(x).tolist() for x in level_starts(np.array(series))]
    assert found == [best_split(x) for x in series]


def test_scale_moves_no_run():
    series = np.random.default_rng(1).integers(0, 50, (20, 88))
    assert (level_starts(series) == level_starts(series * 1_000_000_007)).all()


def test_a_shift_counts_and_an_outlier_does_not(spark, tmp_dir):
    import datetime as dt

    # Made-up history: course A doubles for good in 2010, course B has one odd year.
    terms = [(f"{year}4", "Fall", year, dt.date(year, 9, 1)) for year in range(2005, 2017)]
    sizes = {"A": [30, 31, 29, 30, 31, 60, 61, 59, 60, 62, 60, 61], "B": [30, 31, 29, 30, 31, 90, 31, 29, 30, 32, 30, 31], "C": [7]}
    texts = [f"{term[0]},Fall {term[2]},Oak 101,M,9AM,{name},Name,{size},90" for name, history in sizes.items() for term, size in zip(terms, history)]
    rows = [(i, "a.csv", i, text, dt.datetime(2020, 1, 1)) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string, arrived_at timestamp").write.parquet(f"{tmp_dir}/schedule_lines.parquet")
    spark.createDataFrame(terms, "semester_id string, season string, year int, starts_on date").write.parquet(f"{tmp_dir}/terms.parquet")
    assert {tuple(x) for x in courses.enrollment_shifts(spark, tmp_dir).collect()} == {
        ("A", 1, "20054", "20094", 5, 30.0),
        ("A", 2, "20104", "20164", 7, 60.0),
        ("B", 1, "20054", "20164", 12, 30.5),
        ("C", 1, "20054", "20054", 1, 7.0),
    }
