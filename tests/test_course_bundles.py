"""Bundles of courses on made-up offerings, worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from compare import rows_of_spark

from classgrid.plans import courses

YEARS = range(2010, 2018)
OFFERED = {
    "A": YEARS,
    "B": YEARS,
    "C": range(2010, 2015),  # stops early, so it joins A and B for five years only
    "D": range(2011, 2018, 2),  # every other year
    "E": range(2011, 2018, 2),
    "F": (2010, 2011, 2012),
    "G": (2010, 2011, 2012),  # shares too few terms with F
}


def test_bundles_over_their_longest_spans(spark):
    folder = tempfile.mkdtemp(prefix="classgrid-run-")
    texts = [f"{year}4,Fall {year},Oak 1,M,9AM,{course},Any,30,40" for course, years in OFFERED.items() for year in years]
    rows = [(i, "a.csv", i, text, dt.datetime(2020, 1, 1)) for i, text in enumerate(texts + texts[:9])]
    schema = "line_id bigint, file_name string, line_no int, value string, arrived_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/schedule_lines.parquet")
    spark.createDataFrame([(f"{year}4", year) for year in YEARS], "semester_id string, year int").write.parquet(f"{folder}/terms.parquet")

    found = courses.course_bundles(spark, folder)
    every, early, other = (tuple(f"{year}4" for year in years) for years in (YEARS, range(2010, 2015), range(2011, 2018, 2)))
    want = [(2010, 2017, every, 2, x) for x in "AB"] + [(2010, 2014, early, 3, x) for x in "ABC"] + [(2010, 2017, other, 2, x) for x in "DE"]
    assert rows_of_spark(found) == Counter(want)
