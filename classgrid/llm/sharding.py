"""Spread documents over storage shards with a weighted hash tree.

Shards sit in racks, and racks in regions. A document descends from region to
rack to shard; on each level every branch draws a number from a hash of the
document id and the branch, scaled by the branch's weight, and the smallest
draw wins. A branch's draw depends on nothing but its own weight, so a
document moves only where weights change: a shard that opens a region of its
own takes rows from all others and moves none between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from classgrid.session import work_path
from classgrid.sources.tables import table

SHARDS = 8
SLOT_BLOCK_ROWS = 50_000


@dataclass(frozen=True)
class Shard:
    """One shard's place in the tree and its share of the rows relative to the others."""

    shard: int
    region: int
    rack: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, racks_per_region: int = 2) -> list[Shard]:
    """Equal shards that fill rack after rack and region after region."""
    return [Shard(i, i // (per_rack * racks_per_region), i // per_rack) for i in range(shards)]


def _drawn(key: Column, path: tuple[int, ...], weight: float) -> Column:
    """An exponential draw with rate ``weight``: the least of several falls on each with odds as its weight."""
    bits = F.shiftrightunsigned(F.xxhash64(key, *map(F.lit, path)), 11).cast("double")
    return -F.log((bits + 0.5) / F.lit(float(1 << 53))) / F.lit(float(weight))


def shard_of(key: Column, tree: list[Shard], level: int = 0, path: tuple[int, ...] = ()) -> Column:
    """The shard that ``key`` descends to; null keys descend like any other value."""
    branches: dict[int, list[Shard]] = {}
    for shard in tree:
        branches.setdefault((shard.region, shard.rack, shard.shard)[level], []).append(shard)
    draws = {name: _drawn(key, (*path, name), sum(x.weight for x in below)) for name, below in branches.items()}
    below = {name: F.lit(name) if level == 2 else shard_of(key, x, level + 1, (*path, name)) for name, x in branches.items()}
    if len(branches) == 1:
        return next(iter(below.values()))
    won = F.array_min(F.array(*(F.struct(draw.alias("draw"), F.lit(name).alias("branch")) for name, draw in draws.items())))["branch"]
    chosen = None
    for name, column in below.items():
        chosen = F.when(won == name, column) if chosen is None else chosen.when(won == name, column)
    return chosen


def assign_shards(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    The shard follows from ``doc_id`` and the tree alone. Columns of these
    names are replaced. Null ids share one shard; rows that repeat an id get
    slots of their own. Slots are counted in blocks of about
    ``SLOT_BLOCK_ROWS`` rows, so no task ranks a whole shard.
    """
    blocks = docs.count() // SLOT_BLOCK_ROWS + 1
    block = F.pmod(F.xxhash64("doc_id", F.lit("slot block")), F.lit(blocks))
    # The documents' own columns stay together, so none can clash with those that count.
    placed = docs.drop("shard", "slot").select(F.struct("*").alias("row"), "doc_id", shard_of(F.col("doc_id"), tree).alias("shard"), block.alias("block"))
    sizes = placed.groupBy("shard", "block").count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id")) - 1)
    return ranked.join(starts, ["shard", "block"]).select("row.*", "shard", (F.col("start") + F.col("rank")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, tree: list[Shard]) -> DataFrame:
    """Store ``docs`` as one folder of Parquet files per shard and return what was stored."""
    assigned = assign_shards(docs, tree)
    assigned.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(assigned.schema).parquet(folder)


def documents_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents stored in 8 shards and read back: shard, slot, size, CRC-32, and the shard that 9 shards would give."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return write_shards(docs, work_path(spark, "shards"), even_tree(SHARDS)).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        shard_of(F.col("doc_id"), even_tree(SHARDS + 1)).cast("int").alias("grown_shard"),
    )
