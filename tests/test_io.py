"""Report folders, text inputs and the quarantine job, through real files."""

from __future__ import annotations

import os

import pytest
from compare import rows_of_spark
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from classgrid.plans import lines as L
from classgrid.plans import reports as R
from classgrid.plans.report_text import REPORTS, run_reports
from classgrid.sources.lines import read_text_lines
from classgrid.sources.reports import LAYOUTS, parse_report_lines, read_report, report_lines, write_report
from classgrid.sources.tables import table
from classgrid.streaming.tables import write_batch
from test_fixtures import DEPT_SMALL, SCHEDULE_SMALL


def write_text(folder, name, texts, newline="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(newline.join(texts) + newline)


def test_report_job_writes_text_and_refuses_existing_folder(spark, tmp_dir):
    src = f"{tmp_dir}/in"
    write_text(src, "a.csv", SCHEDULE_SMALL[:9])
    write_text(src, "b.csv", SCHEDULE_SMALL[9:], newline="\r\n")
    out = f"{tmp_dir}/daily"
    R.run_daily_room_usage_report(spark, src, out)
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert "Fall 2015~M\t0001~Elm 1~0004~Oak 101~0002" in got
    assert len(got) == 8
    with pytest.raises(Exception):
        R.run_daily_room_usage_report(spark, src, out)


def test_layouts(spark, tmp_dir):
    src = f"{tmp_dir}/in"
    write_text(src, "a.csv", SCHEDULE_SMALL)
    dsrc = f"{tmp_dir}/dept"
    write_text(dsrc, "d.csv", DEPT_SMALL)
    R.run_yearly_size_report(spark, src, f"{tmp_dir}/yearly")
    R.run_department_size_report(spark, dsrc, f"{tmp_dir}/dept_out")
    R.run_seasonal_slot_report(spark, src, f"{tmp_dir}/seasonal")
    yearly = [r.value for r in spark.read.text(f"{tmp_dir}/yearly").collect()]
    assert "2015~020-059\t037" in yearly
    dept = [r.value for r in spark.read.text(f"{tmp_dir}/dept_out").collect()]
    assert sorted(dept) == ["CSE~025\t020-059", "CSE~050\t000-019", "MTH~033\t140-179", "MTH~066\t180-219"]
    seasonal = [r.value for r in spark.read.text(f"{tmp_dir}/seasonal").collect()]
    assert "Fall\t0001~11AM~0007~9AM~0004" in seasonal


def test_negative_numbers_pad_with_sign(spark, tmp_dir):
    schema = "hall string, min_value bigint, min_label string, max_value bigint, max_label string, avg_value bigint"
    df = spark.createDataFrame([("Pine", -5, "1", 80, "2", 37)], schema)
    write_report(df, f"{tmp_dir}/hall", "hall")
    assert spark.read.text(f"{tmp_dir}/hall").first().value == "Pine\t-005_1_0080_2_0037"


@pytest.mark.parametrize("layout", sorted(LAYOUTS))
def test_read_report_inverts_write(spark, sf_small, tmp_dir, layout):
    builders = {
        "daily": lambda: R.daily_room_usage_report(spark, sf_small),
        "seasonal": lambda: R.seasonal_slot_report(spark, sf_small),
        "hall": lambda: R.hall_utilization_report(spark, sf_small),
        "department": lambda: R.department_size_report(spark, sf_small),
        "yearly": lambda: R.yearly_size_report(spark, sf_small),
    }
    lay = LAYOUTS[layout]
    cols = lay.columns
    report = builders[layout]()
    # Text can only round-trip when no text column holds a TAB or one of the separators.
    clean = F.lit(True)
    for c in cols:
        if c not in lay.widths:
            for ch in {"\t", lay.key_sep, lay.value_sep}:
                clean = clean & ~F.col(c).contains(ch)
    report = report.where(clean)
    path = f"{tmp_dir}/{layout}"
    write_report(report, path, layout)
    back = read_report(spark, path, layout)
    assert rows_of_spark(back.select(*cols)) == rows_of_spark(report.select(*cols))


def test_bad_report_lines_are_dropped(spark):
    # Invented stored lines: one good, then wrong tab count, wrong key pieces, non-integer value.
    texts = ["2015~020-059\t037", "2015~020-059\t037\tx", "2015\t037", "2015~a~b\t037", "2015~020-059\t3.5", "x~y\t+4"]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = sorted(tuple(r) for r in parse_report_lines(df, "yearly").collect())
    assert got == [("2015", "020-059", 37), ("x", "y", 4)]


def test_run_reports_writes_five_folders_once(spark, sf_small, tmp_dir):
    sched, dept = f"{tmp_dir}/s", f"{tmp_dir}/d"
    table(spark, sf_small, "schedule_lines").select("value").write.text(sched)
    table(spark, sf_small, "dept_lines").select("value").write.text(dept)
    run_reports(spark, sched, dept, f"{tmp_dir}/out")
    for name, layout in REPORTS:
        stored = spark.read.text(f"{tmp_dir}/out/{name}")
        expected = report_lines(getattr(R, name)(spark, sf_small), layout).withColumnRenamed("line", "value")
        assert rows_of_spark(stored) == rows_of_spark(expected), name
    with pytest.raises(FileExistsError):
        run_reports(spark, sched, dept, f"{tmp_dir}/out")


def test_text_input_matches_table_input(spark, sf_small, tmp_dir):
    path = f"{tmp_dir}/lines"
    table(spark, sf_small, "schedule_lines").select("value").write.text(path)
    from_text = R.build_hall_utilization(read_text_lines(spark, path))
    assert rows_of_spark(from_text) == rows_of_spark(R.hall_utilization_report(spark, sf_small))


def test_quarantine_job(spark, sf_small, tmp_dir):
    lines = table(spark, sf_small, "schedule_lines")
    L.run_quarantine(lines, f"{tmp_dir}/q")
    quarantined = L.read_quarantine(spark, f"{tmp_dir}/q").select("line_id", "profile", "reason")
    assert rows_of_spark(quarantined) == rows_of_spark(L.schedule_rejections(spark, sf_small))
    clean = L.read_quarantine(spark, f"{tmp_dir}/q", "accepted")
    total = lines.count()
    per_profile = {r.profile: r["count"] for r in clean.groupBy("profile").count().collect()}
    rejected = {r.profile: r["count"] for r in quarantined.groupBy("profile").count().collect()}
    for p in ("P1", "P2", "P3", "P5"):
        assert per_profile.get(p, 0) + rejected.get(p, 0) == total


def test_quarantine_is_written_without_sorting(spark, tmp_dir, monkeypatch):
    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(int(spark.conf.get(name))), write(self, path)))
    before = spark.conf.get(name)
    lines = spark.createDataFrame([(1, "1,Fall 2015,Oak 101,MWF,9AM,100,Algebra,31,40")], "line_id long, value string")
    L.run_quarantine(lines, f"{tmp_dir}/q")
    write_batch(L.line_outcomes(lines), f"{tmp_dir}/s", 0, ("outcome", "profile"))
    assert len(seen) == 2 and min(seen) >= 8  # two outcomes of four profiles
    assert spark.conf.get(name) == before


def test_command_line(spark, tmp_dir):
    from classgrid.__main__ import main

    src = f"{tmp_dir}/in"
    write_text(src, "a.csv", SCHEDULE_SMALL)
    main(["yearly", "--input", src, "--output", f"{tmp_dir}/yearly", "--zero", "lowest"])
    stored = [r.value for r in spark.read.text(f"{tmp_dir}/yearly").collect()]
    assert "2015~000-019\t037" in stored
    with pytest.raises(Exception):
        main(["yearly", "--input", src, "--output", f"{tmp_dir}/yearly"])


def test_command_line_quarantine(spark, tmp_dir):
    from classgrid.__main__ import main

    src = f"{tmp_dir}/in"
    write_text(src, "a.csv", SCHEDULE_SMALL)
    main(["quarantine", "--input", src, "--output", f"{tmp_dir}/q"])
    q = L.read_quarantine(spark, f"{tmp_dir}/q")
    c = L.read_quarantine(spark, f"{tmp_dir}/q", "accepted")
    assert q.count() + c.count() == 4 * len(SCHEDULE_SMALL)
    assert {r.reason for r in q.collect()} >= {"fields", "placeholder", "room", "number"}


def test_yearly_lines_are_listed_by_share(spark, tmp_dir):
    src = f"{tmp_dir}/in"
    write_text(src, "a.csv", SCHEDULE_SMALL)
    R.run_yearly_size_report(spark, src, f"{tmp_dir}/yearly")
    stored = [r.value for r in spark.read.text(f"{tmp_dir}/yearly").collect()]
    assert stored[:4] == ["2015~060-099\t012", "2015~000-019\t025", "2015~220-Inf\t025", "2015~020-059\t037"]
