"""Places of rows in sorted order, counted over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def store_ranked(rows: DataFrame, folder: str, group: Column, order: list[Column]) -> DataFrame:
    """``row`` (all columns of ``rows``), ``group``, ``rank`` and ``members`` for every row.

    ``rank`` counts from 0 in each group by ``order``, and ``members`` is the
    group's size. Rows are dealt to tasks by ranges of group and order, so a
    group of any size is ranked by many tasks; only the number of rows per
    group and task is added up. Rows that tie in ``order`` get different ranks.
    The sorted rows are stored in ``folder``, a new one, which fixes the ranks
    even if an executor is lost.
    """
    keys = {f"order_{i}": x for i, x in enumerate(order)}
    named = rows.select(F.struct(*rows.columns).alias("row"), group.alias("group"), *(x.alias(name) for name, x in keys.items()))
    dealt = named.repartitionByRange("group", *keys).sortWithinPartitions("group", *keys)
    dealt.select("row", "group", F.monotonically_increasing_id().alias("at")).write.parquet(folder)
    # The upper bits of such an id are the task, the lower ones count its rows.
    stored = rows.sparkSession.read.parquet(folder).withColumn("task", F.shiftright("at", 33))
    counts = stored.groupBy("group", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    all_tasks = Window.partitionBy("group")
    before = all_tasks.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("group").alias("same_group"),
        F.col("task").alias("same_task"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(all_tasks).alias("members"),
    )
    same = F.col("group").eqNullSafe(F.col("same_group")) & (F.col("task") == F.col("same_task"))
    return stored.join(starts, same).select("row", "group", (F.col("at") + F.col("shift")).alias("rank"), "members")
