"""Groups of near-duplicate documents: word shingles, MinHash candidates, exact confirmation.

A document is the set of its 5-word runs. One hash function cuts a set into
bins whose smallest members form its signature; empty bins borrow from bins
that a fixed random order picks, so even tiny sets have full signatures.
Documents that agree on a band of four values share a bucket. Within a bucket
only edges to one member, its centre, are confirmed, so a bucket of any size
gives at most one edge per member. A centre that resembles none of the others
leaves similar members apart. Members of buckets that still hold several
groups are therefore hashed again into longer bands, whose buckets hold little
but similar documents, and each new bucket is linked as a star as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classgrid.llm.words import LOWER, mix, slices, split_words
from classgrid.operators.graph import connected_components
from classgrid.session import checkpoint_root, work_path
from classgrid.sources.tables import table

SHINGLE_WORDS = 5
PERCENT = 75
BINS, BAND_ROWS = 128, 4
# Bins and band lengths for documents still apart. A pair at the threshold shares 13 and 11 such bands on average.
FURTHER = ((1024, 8), (4096, 12))
PROBES = 16
SIGNED_TOGETHER = 64_000  # signature values per step, which bounds its memory however long signatures are
SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_key binary, bands array<long>"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text of fewer words is one shingle, a wordless one none."""
    words = split_words(texts, LOWER)
    at = words.fitting(SHINGLE_WORDS)
    hashes, cuts = words.runs(SHINGLE_WORDS, at), np.searchsorted(at, words.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(words.counts == n)
        for i, value in zip(short, words.runs(n, words.first[short]), strict=True):
            sets[i] = np.array([value])
    return sets


def signatures(sets: list[np.ndarray], n_bins: int = BINS) -> np.ndarray:
    """One-permutation MinHash values of sets that are not empty, with every empty bin filled from another.

    An empty bin tries ``PROBES`` others in an order of its own. If all are
    empty too, as in tiny sets, it takes the filled bin that it ranks first.
    """
    values, filled = np.zeros((len(sets), n_bins), np.uint64), np.zeros((len(sets), n_bins), bool)
    for i, hashes in enumerate(sets):
        bins = (hashes >> np.uint64(64 - n_bins.bit_length() + 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))  # hashes are sorted, so a bin begins with its smallest
        values[i, bins[first]], filled[i, bins[first]] = hashes[first], True
    rows, columns = np.nonzero(~filled)
    for tries in range(1, PROBES + 1):
        source = (mix(columns.astype(np.uint64) + np.uint64(n_bins * tries)) % np.uint64(n_bins)).astype(np.int64)
        found = filled[rows, source]
        values[rows[found], columns[found]] = values[rows[found], source[found]]
        rows, columns = rows[~found], columns[~found]
    cuts = np.flatnonzero(np.diff(rows, prepend=-1, append=len(sets)))
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        own, empty = np.flatnonzero(filled[rows[start]]), columns[start:end]
        ranks = mix(((empty[:, None] + n_bins * (PROBES + 1)) * n_bins + own).astype(np.uint64))
        values[rows[start], empty] = values[rows[start], own[ranks.argmin(axis=1)]]
    return values


def band_keys(values: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One key for each band of ``rows`` signature values."""
    n = values.shape[1] // rows
    bands = values[:, : n * rows].reshape(-1, n, rows)
    keys = np.arange(1, n + 1, dtype=np.uint64)[None, :]
    for i in range(rows):
        keys = mix(keys * np.uint64(31) + bands[:, :, i])
    return keys.view(np.int64)


def signed_bands(sets: list[np.ndarray], n_bins: int = BINS, rows: int = BAND_ROWS) -> Iterator[np.ndarray]:
    """The band keys of each set, a few sets at a time."""
    together = SIGNED_TOGETHER // n_bins
    for at in range(0, len(sets), together):
        yield from band_keys(signatures(sets[at : at + together], n_bins), rows)


def _signed(docs: DataFrame, n_bins: int = BINS, rows: int = BAND_ROWS) -> DataFrame:
    """Size, identity and band keys of each document's shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"))
                own = [i for i, x in enumerate(sets) if len(x)]
                keys, bands = [None] * len(sets), [None] * len(sets)
                for i, row in zip(own, signed_bands([sets[i] for i in own], n_bins, rows), strict=True):
                    # Sums of two scramblings and the size tell sets apart.
                    keys[i] = np.array([len(sets[i]), sets[i].sum(), mix(sets[i] ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64).tobytes()
                    bands[i] = row
                columns = [part.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNATURE_SCHEMA)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    for batch in batches:
        for part in slices(batch):
            linked = []
            for one, other in zip(shingle_sets(part.column("text")), shingle_sets(part.column("other_text")), strict=True):
                both = np.sort(np.concatenate([one, other]))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= PERCENT * (len(both) - shared))
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked if their shingle sets share at least ``PERCENT`` per
    cent of their union; links are confirmed on the full sets, and A-Z count as
    a-z. ``component_id`` is the smallest id that links lead to, and the
    document of that id is the one kept. Documents without words, and rows
    with a null id, are linked with nothing and kept. Rows that repeat an id
    are one document.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = work_path(spark, "near-duplicates")
    _signed(docs).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    # Equal sets are one class, named by its smallest id; only classes are compared.
    classes = signed.where("doc_id is not null and set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("a"), F.first("bands").alias("bands"))
    entries = classes.select("a", F.explode("bands").alias("bucket"))
    entries.write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n"), F.min("a").alias("b")).where("n > 1")
    members = entries.join(shared, "bucket").select("a", "bucket", "b")
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    compared = members.select(F.col("a").alias("doc_id")).distinct()
    docs.select("doc_id", "text").join(compared, "doc_id").dropDuplicates(["doc_id"]).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    # First every member with its bucket's centre, then whoever that has left apart.
    _confirmed(members.where("a <> b").select("a", "b").distinct(), texts).write.parquet(f"{folder}/links/round=0")
    groups = connected_components(spark.read.parquet(f"{folder}/links/round=0"), "a", "b")
    for i, (n_bins, rows) in enumerate(FURTHER, 1):
        apart = _divided(_placed(members, groups)).select(F.col("a").alias("doc_id")).distinct()
        bands = _signed(texts.join(apart, "doc_id"), n_bins, rows)
        bands.select(F.col("doc_id").alias("a"), "n_shingles", F.explode("bands").alias("bucket")).write.parquet(f"{folder}/further/round={i}")
        members = spark.read.parquet(f"{folder}/further/round={i}")
        _confirmed(_star_edges(_placed(members, groups)), texts).write.parquet(f"{folder}/links/round={i}")
        # The groups found so far stand for the earlier links, so only new links cause any work.
        found = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(found.unionByName(spark.read.parquet(f"{folder}/links/round={i}")), "a", "b")
    return _labelled(signed, classes, groups)


def _confirmed(edges: DataFrame, texts: DataFrame) -> DataFrame:
    """The edges ``a, b`` whose texts are similar enough."""
    one = edges.join(texts.withColumnRenamed("doc_id", "a"), "a")
    both = one.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text")), "b")
    return both.select("a", "b", "text", "other_text").mapInArrow(_confirm, "a long, b long")


def _placed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets with the group each is in so far."""
    return members.join(groups.withColumnRenamed("node", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))


def _divided(placed: DataFrame, *aggregates: Column) -> DataFrame:
    """The members of buckets that hold more than one group, with ``aggregates`` of their bucket."""
    buckets = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), *aggregates)
    return placed.join(buckets.where("low <> high").drop("low", "high"), "bucket")


def _star_edges(placed: DataFrame) -> DataFrame:
    """An edge from each member of a divided bucket to its centre, unless both are in one group or differ too much in size.

    Each bucket draws its centre, so documents that share several buckets meet several centres.
    """
    drawn = F.min(F.struct(F.xxhash64("bucket", "a").alias("draw"), "a", "component", "n_shingles")).alias("centre")
    least, most = F.least("n_shingles", "centre.n_shingles"), F.greatest("n_shingles", "centre.n_shingles")
    edges = _divided(placed, drawn).where((F.col("component") != F.col("centre.component")) & (100 * least >= PERCENT * most))
    return edges.select(F.greatest("a", "centre.a").alias("a"), F.least("a", "centre.a").alias("b")).distinct()


def _labelled(signed: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    named = classes.select("set_key", "a").join(groups.withColumnRenamed("node", "a"), "a", "left")
    named = named.select("set_key", F.coalesce("component", "a").alias("a"))
    key = F.when(F.col("doc_id").isNotNull(), F.col("set_key"))
    rows = signed.select("doc_id", "n_shingles", key.alias("set_key")).join(named, "set_key", "left")
    component = F.coalesce("a", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))
