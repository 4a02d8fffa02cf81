"""Find benchmark items inside documents, however short the items and long the documents are.

Items and documents are sets of 5-word shingles, and an item is found where
at least three quarters of its shingles occur in a document. Documents are
partitioned by size: each doubling of the set size gets MinHash signatures
with twice as many bins, so the smallest shingle of a bin says as much about a
long document as about a short one. An item is a candidate where any of its
shingles stands in the signature, and its share is then counted exactly on the
document's full set.

A signature holds about four fifths of a document's shingles, so an item with
``FEW_SHINGLES`` of them is missed once in a million times at most. Items with
fewer are looked up among all shingles of a document, and those of less than
five words among all its runs of as many words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classgrid.llm.near_duplicates import PERCENT, SHINGLE_WORDS, shingle_sets
from classgrid.llm.words import LOWER, slices, split_words
from classgrid.sources.tables import table

FEW_SHINGLES = 12
PASS_BYTES = 16_000_000
HIT = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("item_words", T.LongType()), T.StructField("share", T.DoubleType())])
HITS = pa.list_(pa.struct([("item_id", pa.int64()), ("item_words", pa.int64()), ("share", pa.float64())]))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle of each bin, with two to four bins per shingle of a sorted set."""
    bits = np.uint64(len(shingles).bit_length() + 1)
    return shingles[np.flatnonzero(np.diff(shingles >> (np.uint64(64) - bits), prepend=np.uint64(1 << 63)))]


class _Lookup:
    """Which of some shingle sets hold the members of another."""

    def __init__(self, sets: dict[int, np.ndarray]):
        self.shingles = np.concatenate([np.zeros(0, np.uint64), *sets.values()])
        order = np.argsort(self.shingles, kind="stable")
        self.shingles = self.shingles[order]
        self.owners = np.repeat(np.array(list(sets), np.int64), [len(x) for x in sets.values()])[order]

    def shared(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sets that hold any of ``shingles``, and how many each."""
        low, high = np.searchsorted(self.shingles, shingles), np.searchsorted(self.shingles, shingles, "right")
        held = [self.owners[a:b] for a, b in zip(low[low < high], high[low < high], strict=True)]
        return np.unique(np.concatenate([self.owners[:0], *held]), return_counts=True)


def mark_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with ``benchmark_hits``: the items found in each text, as (``item_id``, ``item_words``, ``share`` of its shingles).

    ``items`` has ``item_id`` (long) and ``text``. Short phrases stand in many
    texts by chance; ``item_words`` lets the caller tell how much a hit says.
    Items without words are never found; items that repeat are found each.
    Documents without text have no hits. An existing column ``benchmark_hits``
    is replaced. Items go to the tasks in groups of about ``PASS_BYTES``, so a
    benchmark of any size can be searched.
    """
    docs = docs.drop("benchmark_hits").withColumn("benchmark_hits", F.array().cast(T.ArrayType(HIT)))
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    for number in range(passes):
        group = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).select("item_id", "text").collect()
        texts = pa.array([r.text for r in group], pa.string())
        sizes = split_words(texts).counts.tolist()
        known = [(r.item_id, n, x) for r, n, x in zip(group, sizes, shingle_sets(texts), strict=True) if n]
        if known:
            docs = _search(docs, *map(list, zip(*known, strict=True)))
    return docs


def _search(docs: DataFrame, names: list[int | None], n_words: list[int], sets: list[np.ndarray]) -> DataFrame:
    schema = docs.schema
    whole = {i: x for i, x in enumerate(sets) if n_words[i] >= SHINGLE_WORDS}
    long = _Lookup({i: x for i, x in whole.items() if len(x) >= FEW_SHINGLES})
    short = _Lookup({i: x for i, x in whole.items() if len(x) < FEW_SHINGLES})
    phrases = {n: _Lookup({i: x for i, x in enumerate(sets) if n_words[i] == n}) for n in sorted({x for x in n_words if x < SHINGLE_WORDS})}

    def hit(i: int, share: float) -> dict:
        return {"item_id": names[i], "item_words": n_words[i], "share": share}

    def found(document: np.ndarray) -> list[dict]:
        candidates, _ = long.shared(signature(document))
        shares = [(i, np.isin(sets[i], document, assume_unique=True).sum() / len(sets[i])) for i in candidates.tolist()]
        shares += [(i, n / len(sets[i])) for i, n in zip(*(x.tolist() for x in short.shared(document)), strict=True)]
        return [hit(i, float(share)) for i, share in sorted(shares) if 100 * share >= PERCENT]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hits = [a + found(x) if len(x) else a for a, x in zip(part.column("benchmark_hits").to_pylist(), shingle_sets(part.column("text")), strict=True)]
                words = split_words(part.column("text"), LOWER) if phrases else None
                for n, lookup in phrases.items():
                    at = words.fitting(n)
                    runs = words.runs(n, at)
                    held = np.isin(runs, lookup.shingles)
                    owner = np.searchsorted(words.first, at[held], "right") - 1
                    for row in np.unique(owner):
                        hits[row] = hits[row] + [hit(i, 1.0) for i in lookup.shared(np.unique(runs[held][owner == row]))[0].tolist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(hits, HITS)], part.schema.names)

    return docs.mapInArrow(search, schema)


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in each document, with the share of its shingles that the document holds."""
    marked = mark_benchmark_items(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", F.explode("benchmark_hits").alias("hit")).select("doc_id", "hit.item_id", "hit.share")
