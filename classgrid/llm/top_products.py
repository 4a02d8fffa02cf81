"""Exact search for the largest inner products of query vectors among all vectors.

Vectors are kept in blocks by descending length. A first look at the longest
ones gives each query a score that its k best must reach, so by the
Cauchy-Schwarz inequality blocks of short vectors can be left out as a whole.
Within a block, a rotation taken from a singular value decomposition gathers
most of a vector's length in its first coordinates: the product over these,
plus the product of the remaining lengths, bounds the score, and only pairs
whose bound reaches the query's mark are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from classgrid.session import work_path
from classgrid.sources.tables import table

TOP = 5
QUERY_EVERY = 50
SCALE = 256
ROTATION_SAMPLE = 10_000  # vectors that the rotation is fitted on; any rotation gives the same results
LONGEST = 4_096  # vectors of the first look
CANDIDATE_BLOCK, QUERY_BLOCK, STEP = 8_192, 1_024, 1_024
LEADING_SHARE = 4  # the first bound covers one coordinate in four
BLOCK_SCHEMA = "ids binary, vectors binary, longest double"
QUERY_SCHEMA = "query_ids binary, query_vectors binary, marks binary, reach double"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of ``width`` numbers; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def _search(query_ids, queries, marks, ids, vectors, rotation, k) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, vector ids, scores) of each query's best vectors in one block, as far as they reach its mark."""
    lead = max(1, queries.shape[1] // LEADING_SHARE)
    turned_q, turned_c = queries @ rotation, vectors @ rotation
    length_q, length_c = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    rest_q, rest_c = np.linalg.norm(turned_q[:, lead:], axis=1), np.linalg.norm(turned_c[:, lead:], axis=1)
    marks = marks.copy()
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
    for a in range(0, len(vectors), STEP):  # longest first, so marks rise early
        part = slice(a, a + STEP)
        slack = 1e-9 * length_q * length_c[a] + 1e-9  # rounding of the rotated coordinates
        live = np.flatnonzero(length_q * length_c[a] + slack >= marks)
        if not len(live):
            break  # all further vectors are shorter still
        bound = turned_q[live, :lead] @ turned_c[part, :lead].T + np.outer(rest_q[live], rest_c[part])
        rows, columns = np.nonzero(bound + slack[live, None] >= marks[live, None])
        if not len(rows):
            continue
        cuts = np.searchsorted(rows, np.arange(len(live) + 1))
        for i, q in enumerate(live):
            near = columns[cuts[i] : cuts[i + 1]] + a
            near = near[ids[near] != query_ids[q]]
            if len(near):
                scores = np.append(found[q][1], vectors[near] @ queries[q])
                near = np.append(found[q][0], ids[near])
                keep = _best(scores, near, k)
                found[q] = near[keep], scores[keep]
                if len(keep) == k:
                    marks[q] = max(marks[q], scores[keep[-1]])
    for q, (near, scores) in enumerate(found):
        fit = scores >= marks[q]
        if fit.any():
            yield int(query_ids[q]), near[fit], scores[fit]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors with the largest inner products.

    Both inputs have ``vec_id`` (long) and ``vector`` (array of doubles that
    hold whole numbers; products are exact below 2**53). A vector is never
    its own query's result; ties go to the smaller id. Rows with a null id or
    vector, or with a null or non-finite component, take no part. Shorter
    vectors count as ending in zeros. Fewer than ``k`` candidates give fewer
    rows. Rows that repeat an id are results of their own, but never of that id's
    query. Other columns are ignored.
    """
    sound = F.col("vec_id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    vectors, queries = (x.where(sound).select("vec_id", "vector", F.sqrt(squares).alias("length")) for x in (vectors, queries))
    width = max(vectors.agg(F.max(F.size("vector"))).first()[0] or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0, 1)

    def pad(rows: list) -> np.ndarray:
        return np.array([r.vector + [0.0] * (width - len(r.vector)) for r in rows]).reshape(-1, width)

    sample = pad(vectors.limit(ROTATION_SAMPLE).collect())
    rotation = np.linalg.svd(sample.T @ sample)[0]  # the sample's right singular vectors, by falling singular value
    top_rows = vectors.orderBy(F.desc("length"), "vec_id").limit(LONGEST).collect()
    top_ids, top_vectors = np.array([r.vec_id for r in top_rows], np.int64), pad(top_rows)

    def candidate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, CANDIDATE_BLOCK):
                part = batch.slice(i, CANDIDATE_BLOCK)
                ids = part.column("vec_id").to_numpy()
                yield pa.RecordBatch.from_pydict(
                    {"ids": [ids.tobytes()], "vectors": [_matrix(part.column("vector"), width).tobytes()], "longest": [part.column("length")[0].as_py()]}
                )

    def query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(i, QUERY_BLOCK)
                ids, rows = part.column("vec_id").to_numpy(), _matrix(part.column("vector"), width)
                scores = rows @ top_vectors.T
                scores[ids[:, None] == top_ids] = -np.inf
                marks = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)
                lengths = part.column("length").to_numpy()
                # A block matters to these queries only if its longest vector has at least this length.
                reach = np.min(np.where(marks > 0, marks / np.maximum(lengths, 1e-300), 0.0)) * (1 - 1e-9)
                yield pa.RecordBatch.from_pydict({"query_ids": [ids.tobytes()], "query_vectors": [rows.tobytes()], "marks": [marks.tobytes()], "reach": [reach]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, marks, ids = (np.frombuffer(row[x], kind) for x, kind in (("query_ids", np.int64), ("marks", float), ("ids", np.int64)))
                mine, all_rows = (np.frombuffer(row[x]).reshape(-1, width) for x in ("query_vectors", "vectors"))
                found = list(_search(query_ids, mine, marks, ids, all_rows, rotation, k))
                if found:
                    owners = np.repeat([q for q, _, _ in found], [len(x) for _, x, _ in found])
                    columns = {"query_id": owners, "vec_id": np.concatenate([x for _, x, _ in found]), "score": np.concatenate([x for _, _, x in found]).astype(np.int64)}
                    yield pa.RecordBatch.from_pydict({name: pa.array(x, pa.int64()) for name, x in columns.items()})

    by_length = vectors.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    # Every block of queries meets many blocks of vectors, so both are stored first and made only once.
    spark, folder = vectors.sparkSession, work_path(vectors.sparkSession, "vector-blocks")
    by_length.mapInArrow(candidate_blocks, BLOCK_SCHEMA).write.parquet(f"{folder}/vectors")
    queries.mapInArrow(query_blocks, QUERY_SCHEMA).write.parquet(f"{folder}/queries")
    blocks, asked = spark.read.parquet(f"{folder}/vectors"), spark.read.parquet(f"{folder}/queries")
    # Blocks of queries meet blocks of vectors; each row stands for thousands.
    met = blocks.join(asked, F.col("longest") >= F.col("reach"))
    hits = met.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def most_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding the 5 others with the largest inner products, on components scaled to whole numbers."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = table(spark, data_dir, "embeddings").where(sound).select("vec_id", scaled.alias("vector"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
