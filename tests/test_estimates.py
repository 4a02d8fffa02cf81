"""Approximate queries within their stated error, and the forecast against its baseline."""

from __future__ import annotations

import math

import pytest
from compare import duck
from pyspark.sql import functions as F

from classgrid.plans import courses, usage
from classgrid.plans import reference_sql as RS
from classgrid.plans.lines import dept_raw
from classgrid.plans.reports import p4_band_lines


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_distinct_rooms_within_five_percent(spark, request, folder):
    data = request.getfixturevalue(folder)
    con = duck(data)
    exact = dict(con.sql(f"WITH {RS._SCHED} SELECT semester, count(DISTINCT location) FROM sched "
                         f"WHERE {RS.S.accepted(RS.P1)} GROUP BY 1").fetchall())
    got = {r.semester: r.approx_rooms for r in usage.approx_distinct_rooms_per_semester(spark, data).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_distinct_rooms_of_every_span(spark, request, folder):
    data = request.getfixturevalue(folder)
    exact = {tuple(x[:3]): x[3] for x in duck(data).sql(RS.DISTINCT_ROOMS_ANY_SPAN_SQL).fetchall()}
    rows = usage.distinct_rooms_any_span(spark, data).collect()
    got = {tuple(x)[:3]: x.approx_rooms for x in rows}
    assert len(rows) == len(got) and set(got) == set(exact)
    assert all(abs(got[x] - exact[x]) <= 0.05 * exact[x] for x in exact)


def test_quantiles_within_rank_error(spark, sf_mid):
    got = usage.approx_enrollment_quantiles_by_department(spark, sf_mid).collect()
    values = {}
    for r in p4_band_lines(dept_raw(spark, sf_mid)).select("department", "enrolled").collect():
        values.setdefault(r.department, []).append(r.enrolled)
    for r in got:
        vals = sorted(values[r.department])
        n = len(vals)
        assert r.n_lines == n and r.p50 <= r.p90
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= slack for k in ranks), (r.department, q)


def test_top_locations(spark, sf_mid):
    exact = {r.location: r.meetings for r in usage.room_day_usage(spark, sf_mid)
             .groupBy("location").agg(F.sum("meetings").alias("meetings")).collect()}
    total = sum(exact.values())
    got = {r.location: r.meetings for r in usage.approx_top_locations(spark, sf_mid).collect()}
    assert {k for k, v in exact.items() if v >= 0.005 * total} <= set(got)
    assert all(exact[k] >= 0.004 * total and abs(v - exact[k]) <= 0.001 * total for k, v in got.items())


def test_forecast_beats_course_mean(spark, sf_mid):
    con = duck(sf_mid)
    con.execute(f"CREATE TEMP TABLE latest AS {RS.UPSERT_LATEST_SECTIONS_SQL}")
    con.execute("CREATE TEMP TABLE d AS SELECT l.*, t.year AS y FROM latest l JOIN terms t USING (semester_id)")
    truth = {tuple(r[:5]): r[5] for r in con.sql(
        "SELECT semester_id, course_num, location, days, time_slot, enrolled FROM d WHERE y IN (2025, 2026)").fetchall()}
    baseline_mae = con.sql("""
        WITH tr AS (SELECT * FROM d WHERE y BETWEEN 2005 AND 2024),
             m AS (SELECT course_num, avg(enrolled) AS p FROM tr GROUP BY 1)
        SELECT avg(abs(coalesce(m.p, (SELECT avg(enrolled) FROM tr)) - te.enrolled))
        FROM d te LEFT JOIN m USING (course_num) WHERE te.y IN (2025, 2026)""").fetchall()[0][0]
    got = courses.enrollment_forecast(spark, sf_mid).collect()
    assert len(got) == len(truth)
    assert all(r.predicted >= 0 for r in got)
    mae = sum(abs(r.predicted - truth[(r.semester_id, r.course_num, r.location, r.days, r.time_slot)]) for r in got) / len(got)
    assert mae <= baseline_mae
