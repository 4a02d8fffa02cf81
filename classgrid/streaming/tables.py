"""Idempotent table writes for streaming sinks.

A micro-batch may be replayed after a failure. Every write here gives the
same table whether a batch is applied once or twice: rows are replaced by
key, or a batch's output lands in its own ``batch_id`` partition and a
replay overwrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classgrid.sources.maintained import merge_into, replace_by
from classgrid.sources.partitioned import ROW_GROUP_BYTES, open_together


def replace_rows(table_path: str, updates: DataFrame, keys: tuple[str, ...], partition_col: str | None = None) -> None:
    """Make ``updates`` the current rows of their keys in the table at ``table_path``; rows of other keys stay."""
    merge_into(updates, table_path, replace_by(*keys), partition_col)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    """Write one micro-batch into its own ``batch_id`` partition; a replay overwrites it."""
    writer = (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .partitionBy(*partition_cols, "batch_id")
    )
    with open_together(df.sparkSession):
        writer.parquet(path)
