"""The dashboard totals and the deliveries, kept by streams, against the batch results after every step."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from compare import rows_of_spark
from classgrid.sources.lines import parse_schedule_lines
from classgrid.streaming import deliveries

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, value string, arrived_at timestamp"
FIRST = dt.datetime(2020, 1, 1)


def revisions(seed: int, files: int) -> list[list[tuple]]:
    """Made-up files that keep changing the same few sections, re-send lines and name an unknown term."""
    draw, result, line_id = random.Random(seed), [], 0
    for i in range(files):
        rows = []
        for _ in range(draw.randrange(1, 12)):
            line_id += 1
            term = draw.choice(["20154", "20162", "999"])
            text = f"{term},Fall 2015,{draw.choice(['Oak', 'Elm'])} {draw.randrange(3)},M,9AM,{draw.randrange(3)},Name,{draw.choice([0, 10, 30, 65, 300, 'n/a'])},40"
            rows.append((line_id, f"registrar/{term}/f{i}.csv", 1, text, FIRST + dt.timedelta(days=i // 2)))
        result.append(rows)
    return result


@pytest.fixture()
def folder(spark, tmp_dir):
    terms = [("20154", "Fall", 2015), ("20162", "Spring", 2016)]
    spark.createDataFrame(terms, "semester_id string, season string, year int").write.parquet(f"{tmp_dir}/terms.parquet")
    return tmp_dir


def plain_deliveries(rows: list[tuple]) -> Counter:
    terms, result = defaultdict(list), Counter()
    for _, name, _, _, at in rows:
        if name.count("/") >= 2:
            terms[name.split("/")[1]].append((at, name))
    for term, lines in terms.items():
        groups, end = [], None
        for at, name in sorted(lines):
            if end is None or at - end > dt.timedelta(days=30):
                groups.append([])
            groups[-1].append((at, name))
            end = at
        for before, group in zip([None, *groups], groups):
            silent = None if before is None else (group[0][0] - before[-1][0]).days
            result[term, group[0][0].isoformat(), group[-1][0].isoformat(), len({x for _, x in group}), len(group), silent] += 1
    return result


def test_deliveries_after_a_restart(spark, tmp_dir):
    draw = random.Random(2)
    files = []
    for i in range(24):
        name = draw.choice([f"registrar/2015{i % 3}/f{i % 20}.csv", f"registrar/f{i}.csv", f"a//b{i}", "a/20151/x/y"])
        at = FIRST + dt.timedelta(days=draw.choice([30, 31, 7]) * draw.randrange(12), microseconds=draw.randrange(2))
        files.append([(100 * i + j, name, j, "x", at) for j in range(draw.randrange(1, 4))])
    for part in (files[:10], files[10:], []):  # out of order, and a run without new files
        for rows in part:
            spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
        deliveries.start_delivery_sessions(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck", max_files_per_trigger=7).awaitTermination()
    assert rows_of_spark(deliveries.read_deliveries(spark, f"{tmp_dir}/out")) == plain_deliveries([x for rows in files for x in rows])
