"""Command line for the folder-to-folder jobs.

Run with ``python -m classgrid`` (or submit a script that calls ``main``):

    python -m classgrid daily --input exports/ --output reports/daily
    python -m classgrid department --input dept_exports/ --output reports/dept --zero lowest
    python -m classgrid reports --schedule exports/ --dept dept_exports/ --output reports/
    python -m classgrid quarantine --input exports/ --output judged/

Inputs are folders (or files) of raw export lines; every job fails if an
output folder exists. The Spark session comes from the launcher's settings.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from classgrid.plans import lines, report_text, reports
from classgrid.sources.lines import read_text_lines


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="classgrid", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("daily", "seasonal", "hall"):
        p = sub.add_parser(name, help=f"{name} report")
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--row-mean", action="store_true", help="ordinary mean instead of the mean of distinct values")
    for name in ("department", "yearly"):
        p = sub.add_parser(name, help=f"{name} size report")
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--zero", choices=("top", "lowest"), default="top")
        if name == "department":
            p.add_argument("--all-ties", action="store_true", help="keep every band, tied shares included")
    p = sub.add_parser("reports", help="all five reports, reading each input once")
    p.add_argument("--schedule", required=True)
    p.add_argument("--dept", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("quarantine", help="split lines into rejected and accepted ones")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--layout", choices=("schedule", "dept"), default="schedule")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"classgrid-{args.job}").getOrCreate()
    if args.job in ("daily", "seasonal", "hall"):
        avg_over = "rows" if args.row_mean else "distinct"
        run = {
            "daily": reports.run_daily_room_usage_report,
            "seasonal": reports.run_seasonal_slot_report,
            "hall": reports.run_hall_utilization_report,
        }[args.job]
        run(spark, args.input, args.output, avg_over)
    elif args.job == "department":
        reports.run_department_size_report(
            spark, args.input, args.output, args.zero, "all" if args.all_ties else "one"
        )
    elif args.job == "yearly":
        reports.run_yearly_size_report(spark, args.input, args.output, args.zero)
    elif args.job == "reports":
        report_text.run_reports(spark, args.schedule, args.dept, args.output)
    elif args.job == "quarantine":
        lines.run_quarantine(read_text_lines(spark, args.input), args.output, args.layout)


if __name__ == "__main__":
    main()
