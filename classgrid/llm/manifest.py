"""Merkle manifest of a dataset: one root digest that vouches for every row, and each row's proof.

Rows are the leaves of one hash tree per group, and the groups' roots are the
leaves of a last tree. Every node is labelled with the interval of leaf ranks
that it covers, so all relations in a tree follow from intervals: a node's
ancestors are the nodes whose intervals contain its own, and its siblings
cover what its parent's interval holds besides its own.

Levels are taken in bands of ``BAND_LEVELS``. Within a band, the nodes under
one common ancestor form a block of at most ``2 ** BAND_LEVELS`` lowest nodes,
so no task ever holds a whole tree. A block's nodes are hashed upwards, band
after band, and then joined with their ancestors from the top band down.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classgrid.llm.ranks import store_ranked
from classgrid.session import work_path
from classgrid.sources.tables import table

BAND_LEVELS = 10
NODE = pa.schema(
    [("tree", pa.string()), ("members", pa.int64()), ("level", pa.int32()), ("first", pa.int64()), ("last", pa.int64()), ("digest", pa.string())]
)
NODE_SCHEMA = "tree string, members long, level int, first long, last long, digest string"
PATH = "array<struct<before: string, after: string>>"
IS_ROOT = "first = 0 and last = members - 1"  # no other node holds all leaves
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TAMPERED_ONE_IN = 7


def row_digest(*fields: Column | str) -> Column:
    """Hex SHA-256 of some fields, each written as its length in bytes, ``:`` and its value, or ``-`` if null."""
    texts = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def folded(leaf: str, path: str = "path") -> Column:
    """The root that a leaf digest leads to when it is hashed with its siblings level by level."""
    return F.aggregate(path, F.col(leaf), lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))


def proof_digest(path: str = "path") -> Column:
    """Hex SHA-256 of the digests of all siblings on the way to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["before"], x["after"])), ""), 256)


def _block(level: int) -> Column:
    """The block of a node in the band that begins at ``level``: the place of their common ancestor in its own level."""
    return F.shiftright("first", level + BAND_LEVELS)


def _grow(block: pa.Table, levels: int) -> pa.Table:
    """The ancestors, up to ``levels`` higher, of the nodes of one block."""
    tree, members, level = (block.column(x)[0].as_py() for x in ("tree", "members", "level"))
    row = sorted(zip(*(block.column(x).to_pylist() for x in ("first", "last", "digest")), strict=True))
    grown = []
    for above in range(level + 1, level + levels + 1):
        if 1 << (above - 1) >= members:
            break
        runs = [row[i : i + 2] for i in range(0, len(row), 2)]
        row = [(x[0][0], x[-1][1], sha256("".join(digest for _, _, digest in x).encode()).hexdigest()) for x in runs]
        grown += [(tree, members, above, *x) for x in row]
    return pa.Table.from_pylist([dict(zip(NODE.names, x, strict=True)) for x in grown], NODE)


def _attach(lowest: pa.Table, above: pa.Table) -> pa.Table:
    """The lowest nodes of a block with ``path``, their siblings on every level up to the root.

    ``above`` holds the block's other nodes; the top one carries the path that
    leads on from it. A lone leaf is its own top.
    """
    start, own = lowest.column("first").to_numpy(), lowest.column("level")[0].as_py()
    first, last, level = (np.concatenate([lowest.column(x).to_numpy(), above.column(x).to_numpy()]) for x in ("first", "last", "level"))
    top = max(above.select(["level", "path"]).to_pylist(), key=lambda x: x["level"])
    onward = [x[side] for x in top["path"] for side in ("before", "after")]
    digests = pa.array(["", *lowest.column("digest").to_pylist(), *above.column("digest").to_pylist(), *onward], pa.string())
    # Per level, which digest stands ahead of the node on each leaf's path and which behind it; 0 is none.
    steps, children, child = [], None, None
    for here in range(own, top["level"] + 1):
        nodes = np.flatnonzero(level == here)
        nodes = nodes[np.argsort(first[nodes], kind="stable")]
        around = nodes[np.searchsorted(first[nodes], start, "right") - 1]  # the node whose interval contains the leaf's
        if children is not None:
            # What the parent's interval holds ahead of the child's and behind it are the siblings' intervals.
            ahead = np.searchsorted(first[children], first[around])
            behind = np.minimum(np.searchsorted(first[children], last[child] + 1), len(children) - 1)
            steps.append((np.where(first[around] < first[child], children[ahead] + 1, 0), np.where(last[around] > last[child], children[behind] + 1, 0)))
        children, child = nodes, around
    steps += [(np.full(len(start), 1 + len(first) + i), np.full(len(start), 2 + len(first) + i)) for i in range(0, len(onward), 2)]
    sides = [digests.take(pa.array(np.stack([x[side] for x in steps], axis=1).ravel() if steps else [], pa.int64())) for side in (0, 1)]
    offsets = pa.array(np.arange(len(start) + 1) * len(steps), pa.int32())
    return lowest.append_column("path", pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(sides, ["before", "after"])))


class _Forest:
    """Hash trees over ``leaves``: the columns of ``NODE``, where ``first`` and ``last`` are the leaf's rank, and others."""

    def __init__(self, leaves: DataFrame, folder: str):
        self.bands, lowest, level, levels = [], leaves, 0, BAND_LEVELS
        most = leaves.agg(F.max("members")).first()[0] or 0
        while not self.bands or 1 << level < most:
            stored = f"{folder}/level={level}"
            lowest.select(*NODE.names).groupBy("tree", _block(level)).applyInArrow(lambda block: _grow(block, levels), NODE_SCHEMA).write.parquet(stored)
            above = leaves.sparkSession.read.schema(NODE_SCHEMA).option("basePath", stored).parquet(stored)
            self.bands.append((level, lowest, above))
            level += levels
            lowest = above.where((F.col("level") == level) & ~F.expr(IS_ROOT))
        self.roots = self.bands[0][1].select(*NODE.names).where(IS_ROOT)
        for _, _, above in self.bands:
            self.roots = self.roots.unionByName(above.where(IS_ROOT))

    def with_paths(self, onward: DataFrame) -> DataFrame:
        """The leaves with ``path``; ``onward`` (``tree, path``) says how each tree's root leads on."""
        roots = self.roots.join(onward, "tree").select("tree", "level", "first", "path")
        known = roots
        for level, lowest, above in reversed(self.bands):
            others = above.unionByName(lowest.select(*NODE.names).where(IS_ROOT)).join(known, ["tree", "level", "first"], "left")
            schema = T.StructType([*lowest.schema.fields, *roots.select("path").schema.fields])
            blocks = lowest.groupBy("tree", _block(level)).cogroup(others.groupBy("tree", _block(level)))
            attached = blocks.applyInArrow(_attach, schema)
            known = roots.unionByName(attached.select("tree", "level", "first", "path"))
        return attached


def _leaves(ranked: DataFrame, tree: Column, digest: str) -> DataFrame:
    rank = F.col("rank")
    return ranked.select("row", tree.alias("tree"), "members", F.lit(0).alias("level"), rank.alias("first"), rank.alias("last"), F.col("row")[digest].alias("digest"))


def merkle_manifest(rows: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``; existing columns of these names are replaced.

    ``digest`` names the column that holds each row's hex digest. The rows of
    one ``group`` value, sorted by ``order`` (nulls first, ties by digest), are
    the leaves of a tree: while several nodes are left, every two consecutive
    ones become the SHA-256 of their digests, and so does a last one without a
    partner. The groups' roots, nulls first, form a tree in the same way.
    ``path`` lists the siblings before and behind the way to the root; see
    :func:`folded`. Equal rows get places of their own. An empty table has no
    manifest, and gives no rows.
    """
    folder = work_path(rows.sparkSession, "manifest")
    rows = rows.drop("subroot", "root", "path")
    ranked = store_ranked(rows, f"{folder}/rows", F.col(group), [F.col(order), F.col(digest)])
    # A mark ahead of the value tells a null group from an empty text and keeps the order.
    groups = _Forest(_leaves(ranked, F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("")), digest), f"{folder}/groups")
    subroots = store_ranked(groups.roots.select("tree", "digest"), f"{folder}/subroots", F.lit("all"), [F.col("tree")])
    whole = _Forest(_leaves(subroots, F.col("group"), "digest"), f"{folder}/whole")
    top = whole.roots.select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    onward = whole.with_paths(top).join(top.drop("path"), "tree").select("row.*", "root", "path").withColumnRenamed("digest", "subroot")
    onward.write.parquet(f"{folder}/onward")
    onward = rows.sparkSession.read.parquet(f"{folder}/onward")
    attached = groups.with_paths(onward.select("tree", "path"))
    return attached.select("tree", "row", "path").join(onward.drop("path"), "tree").select("row.*", "subroot", "root", "path")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents by language, checked against copies of which one in seven has a changed length.

    ``folded_root`` is the root that a document as found leads to, and
    ``verified`` whether that is the manifest's root.
    """
    docs = table(spark, data_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string")) % TAMPERED_ONE_IN == 0
    found = F.when(tampered, row_digest(*(F.col(x) + 1 if x == "n_chars" else x for x in DOCUMENT_FIELDS)))
    leaf = row_digest(*DOCUMENT_FIELDS)
    path = work_path(spark, "document-digests")
    docs.select("doc_id", "lang", leaf.alias("leaf"), found.alias("found")).write.parquet(path)
    manifest = merkle_manifest(spark.read.parquet(path), "leaf", "lang", "doc_id").withColumn("found", F.coalesce("found", "leaf"))
    checked = manifest.select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), folded("found").alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
