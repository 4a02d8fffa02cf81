"""Small DataFrames that tests build from literal rows."""

from __future__ import annotations


def lines_df(spark, texts, start_id: int = 1):
    """A line table from raw texts; ids count up from ``start_id``."""
    import datetime as dt

    rows = [
        (start_id + i, f"registrar/1/f{i // 50}.csv", i + 1, t, dt.datetime(2020, 1, 1))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(
        rows, "line_id bigint, file_name string, line_no int, value string, arrived_at timestamp"
    )
