"""Remove passages that occur more than once in a corpus, within a document or across documents.

A passage is a window of ``window`` consecutive words whose word sequence also
starts somewhere else. The search hashes short runs of words only where the
word position modulo a period lies in a difference cover. For any two
positions of equal text, some small common shift puts both on the cover, so
two equal windows always share such an anchor. Documents with repeated
anchors then hash the full windows around them, and the windows that repeat
are removed. Only anchors (about a quarter of all positions) and windows near
repeated anchors travel between tasks, and no pairs of documents are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classgrid.llm.repeats import Found, bucket_count, repeated_places
from classgrid.llm.words import Words, slices, split_words
from classgrid.sources.tables import table

WINDOW_WORDS = 35
# Perfect difference sets: every shift modulo the period is the difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}


def _period(window: int) -> int:
    """The longest period that leaves anchors of at least a third of the window."""
    return max(p for p in COVERS if p == 1 or 3 * p <= 2 * window)


def _marked(words: Words, lists: pa.Array, before: int, after: int) -> np.ndarray:
    """Words within ``before`` words ahead of or ``after`` words behind a listed position of their own text."""
    edges = np.zeros(len(words.hashes) + 1, np.int32)
    for i, places in enumerate(lists.to_pylist()):
        if places:
            a, b = words.first[i], words.first[i + 1]
            at = np.frombuffer(places, np.int32) + a
            at = at[at < b]
            np.add.at(edges, np.maximum(at - before, a), 1)
            np.add.at(edges, np.minimum(at + after + 1, b), -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_words`` and ``n_removed`` (words before, words cut).

    Needs ``doc_id`` (long) and ``text``; other columns are kept, but columns
    named ``n_words`` or ``n_removed`` are replaced. The space behind a cut
    word goes with it; all else stays as written. Windows are judged on the
    input. Null and wordless texts stay as they are with counts of 0. Rows
    that repeat a row count as further occurrences, so all their windows go.
    Rows with a null ``doc_id`` take no part and stay as they are, with
    nothing removed.
    """
    period = _period(window)
    cover, anchor = np.array(COVERS[period]), window - period + 1
    # The search adds a column of this name for a while; one of the documents' own steps aside.
    docs = docs.drop("n_words", "n_removed").withColumnsRenamed({"places": "documents' places"})
    texts = docs.where(F.col("doc_id").isNotNull())
    buckets = bucket_count(texts)

    def anchors(batch: pa.RecordBatch) -> Iterator[Found]:
        for part in slices(batch):
            words = split_words(part.column("text"))
            places = words.places()
            at = words.fitting(anchor)
            at = at[np.isin(places[at] % period, cover)]
            yield words.runs(anchor, at), _owners(part, words)[at], places[at].astype(np.int32)

    def windows(batch: pa.RecordBatch) -> Iterator[Found]:
        for part in slices(batch):
            words = split_words(part.column("text"))
            at = words.fitting(window)
            at = at[_marked(words, part.column("places"), period - 1, 0)[at]]
            yield words.runs(window, at), _owners(part, words)[at], words.places()[at].astype(np.int32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _without(part, window)

    shared = repeated_places(texts.select("doc_id", "text"), anchors, buckets, key_bytes=4)
    near = texts.select("doc_id", "text").join(shared.hint("shuffle_hash"), "doc_id")
    repeated = repeated_places(near, windows, buckets)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    known = texts.join(repeated.hint("shuffle_hash"), "doc_id", "left").select(*docs.columns, "places")
    unknown = docs.where(F.col("doc_id").isNull()).withColumn("places", F.lit(None).cast("binary"))
    return known.unionByName(unknown).mapInArrow(cut, schema).withColumnsRenamed({"documents' places": "places"})


def _owners(part: pa.RecordBatch, words: Words) -> np.ndarray:
    return np.repeat(part.column("doc_id").to_numpy(zero_copy_only=False), words.counts)


def _without(part: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """A batch with the words of the listed windows cut from its texts."""
    texts = part.column("text")
    words = split_words(texts)
    gone = _marked(words, part.column("places"), 0, window - 1)
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
    if gone.any():
        # A cut reaches from a word's start to the next word of its text, or to the end of the text.
        stops = np.append(words.starts[1:], len(words.data))
        last = words.first[1:][words.counts > 0] - 1
        stops[last] = words.offsets[1:][words.counts > 0]
        edges = np.zeros(len(words.data) + 1, np.int8)
        edges[words.starts[gone]] += 1
        np.subtract.at(edges, stops[gone], 1)
        kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
        offsets = np.concatenate([[0], np.cumsum(kept)])[words.offsets].astype(np.int32)
        valid = None if not texts.null_count else pa.array(texts.is_valid()).buffers()[1]
        texts = pa.Array.from_buffers(pa.string(), len(texts), [valid, pa.py_buffer(offsets), pa.py_buffer(words.data[kept])])
    columns = [texts if name == "text" else part.column(name) for name in part.schema.names if name != "places"]
    names = [name for name in part.schema.names if name != "places"]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64())], [*names, "n_words", "n_removed"]
    )


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeated passages, and the SHA-256 of the kept words joined by one space."""
    cleaned = remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " ")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(spaced).cast("binary"), 256).alias("kept_sha256"))
