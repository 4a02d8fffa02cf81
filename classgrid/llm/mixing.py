"""Mix sources to target weights by balanced sampling of whole documents.

Every source gets a target in words. Its documents are all taken the same whole
number of times, and the fraction that is left is each document's chance of
one more copy. The cube method turns chances into decisions: it moves the
chances of three documents at once in the direction that keeps both their
expected words and their expected number, until one of them is 0 or 1 and the
next document takes its place. What remains in the end is a handful of
documents per source, whose best rounding is found by trying all.

Documents are balanced in blocks of about ``BLOCK_DOCUMENTS``, and the few
that each block leaves open are balanced again, so a source of any size is
spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgrid.llm.ranks import store_ranked
from classgrid.session import work_path
from classgrid.sources.tables import table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_DOCUMENTS = 4_000
OPEN_DOCUMENTS = 12  # left to the last step, which tries all 2 ** 12 ways to round them
EXACT = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``source, documents, source_size, target`` for documents given as ``source, size``.

    Sources in code point order, null last, have the given weights in turn and
    share the sum of all sizes by weight. No target exceeds ``most_repeats``
    times its source's size; what is too much is shared again by the others.
    """
    folder = work_path(sizes.sparkSession, "sources")
    sums = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    ranked = store_ranked(sums, folder, F.lit("all"), [F.col("source").isNull(), F.col("source")])
    turn = F.get(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights)).cast("int"))
    sources = ranked.select("row.*", turn.cast("double").alias("weight")).withColumn("most", F.col("source_size") * float(most_repeats))
    per_weight, capped_before = 0.0, -1
    while True:
        capped = F.col("most") < F.col("weight") * per_weight
        open_weight, given, total, n = sources.agg(
            F.sum(F.when(~capped, F.col("weight"))), F.sum(F.when(capped, F.col("most"))), F.sum("source_size"), F.count_if(capped)
        ).first()
        if n == capped_before or not open_weight:
            break
        per_weight, capped_before = (total - (given or 0.0)) / open_weight, n
    return sources.select("source", "documents", "source_size", F.least("most", F.col("weight") * per_weight).alias("target"))


def _fly(sizes: list[float], chances: list[float], draws: list[float]) -> None:
    """Move ``chances`` to 0 or 1 in place, keeping their sum and the sum of sizes times chances; at most two stay open."""
    active: list[int] = []
    for i in range(len(sizes)):
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = active
        # Orthogonal to (1, 1, 1) and to the three sizes.
        way = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
        if not any(way):
            way = (1.0, -1.0, 0.0)
        up = min((1 - chances[j] if w > 0 else chances[j]) / abs(w) for j, w in zip(active, way) if w)
        down = min((chances[j] if w > 0 else 1 - chances[j]) / abs(w) for j, w in zip(active, way) if w)
        # Each way as likely as the other is far, so chances stay right on average.
        step = up if draws[i] * (up + down) < down else -down
        for j, w in zip(active, way):
            moved = chances[j] + step * w
            chances[j] = 0.0 if moved < EXACT else 1.0 if moved > 1 - EXACT else moved
        active = [j for j in active if 0 < chances[j] < 1]


def _land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The way to round a few chances that comes nearest to the expected size; a document too many or too few counts as one word."""
    ways = (np.arange(1 << len(sizes))[:, None] >> np.arange(len(sizes))) & 1
    off = np.abs(ways @ sizes - chances @ sizes) + np.abs(ways.sum(axis=1) - chances.sum())
    return ways[np.argmin(off)].astype(float)


def _balance(block: pa.Table) -> pa.Table:
    """Decide the documents of a block, but for the last few where the source has other blocks."""
    block = block.sort_by([("draw", "ascending"), ("size", "ascending")])
    sizes, chances = block.column("size").to_numpy().astype(float), block.column("chance").to_numpy().copy()
    flown = max(len(sizes) - OPEN_DOCUMENTS + 2, 0)
    moved = chances[:flown].tolist()
    # Documents come in random order; their hashes also decide between two ways.
    draws = (block.column("draw").to_numpy()[:flown].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)) / 2.0**53
    _fly(sizes[:flown].tolist(), moved, draws.tolist())
    chances[:flown] = moved
    left = np.flatnonzero((chances > 0) & (chances < 1))
    if block.column("blocks")[0].as_py() == 1 and len(left):
        chances[left] = _land(sizes[left], chances[left])
    return block.set_column(block.schema.get_field_index("chance"), "chance", pa.array(chances))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs`` (``doc_id, source, text``).

    ``size`` is the number of words, and ``copies`` how often the mix takes the
    document, so that a source's words come near its target; see
    :func:`source_targets`. The choice depends on ids and texts alone, so it is
    the same in every run. Null texts have no words, and a source without words
    is not taken. Rows that repeat an id are decided one by one. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "mix")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("draw")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    source_targets(sizes.select("source", "size"), weights, most_repeats).withColumnRenamed("source", "of").write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")

    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sampled = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("chance", times - F.floor(times)).withColumn("copies", F.floor(times))
    sampled = sampled.select("doc_id", "source", "size", "draw", "source_size", "target", "copies", "chance", F.col("documents").alias("left"))
    is_open, decided = (F.col("chance") > 0) & (F.col("chance") < 1), []
    most, turn = targets.agg(F.max("documents")).first()[0] or 0, 0
    while True:
        decided.append(sampled.where(~is_open))
        blocks = F.ceil(F.col("left") / BLOCK_DOCUMENTS)
        parted = sampled.where(is_open).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("draw", F.lit(turn)), blocks))
        balanced = parted.groupBy("source", "block").applyInArrow(_balance, parted.schema)
        # A source's blocks leave at most this many documents open.
        balanced = balanced.withColumn("left", F.col("blocks") * OPEN_DOCUMENTS).drop("blocks", "block")
        balanced.write.parquet(f"{folder}/turn={turn}")
        sampled = spark.read.parquet(f"{folder}/turn={turn}").drop("turn")
        if most <= BLOCK_DOCUMENTS:
            break
        most, turn = -(-most // BLOCK_DOCUMENTS) * OPEN_DOCUMENTS, turn + 1
    mixed = reduce(DataFrame.unionByName, [*decided, sampled])
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") + F.col("chance")).cast("long").alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, next to its source's size and target."""
    mixed = mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
