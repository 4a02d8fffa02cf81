"""Which of the keys that many documents offer occur more than once, without gathering a document or a key anywhere.

Tasks send each key at most once per parcel of about a million to the bucket
of its highest bits, packed in one binary value per bucket. A bucket holds a
bounded number of keys, since the number of buckets follows the input, and a
key that fills much of the corpus reaches its bucket once per parcel only.
The bucket's answer names the places (document, position) of repeated keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classgrid.llm.words import mix, pack_ints, unpack_ints

PARCEL = 1_000_000
BUCKET_BYTES = 16_000_000
PARCEL_SCHEMA = "bucket long, keys binary, repeated binary, docs binary, places binary"
Found = tuple[np.ndarray, np.ndarray, np.ndarray]


def bucket_count(texts: DataFrame) -> int:
    """Buckets for the keys of ``texts``: one per ``BUCKET_BYTES`` of text."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(total // BUCKET_BYTES) + 1


def _parcels(found: list[Found], buckets: int, key_bytes: int) -> Iterator[pa.RecordBatch]:
    keys, docs, places = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(keys)
    keys, docs, places = keys[order], docs[order], places[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    heads = np.flatnonzero(new)
    many = np.diff(heads, append=len(keys)) > 1
    # The bucket is the key's share of the key range, so sorted keys lie in bucket order.
    bucket = (keys[heads] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    sent = keys[heads].astype(np.uint32) if key_bytes == 4 else keys[heads]
    cuts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
    rows = [
        (int(bucket[a]), sent[a:b].tobytes(), np.packbits(many[a:b]).tobytes(), pack_ints(docs[heads[a:b]]), pack_ints(places[heads[a:b]]))
        for a, b in zip(cuts, [*cuts[1:], len(heads)], strict=True)
    ]
    if not new.all():  # further places of keys that repeat here are settled; any bucket can pass them on
        rows.append((int(keys[0] % np.uint64(buckets)), b"", b"", pack_ints(docs[~new]), pack_ints(places[~new])))
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
    names = [x.split()[0] for x in PARCEL_SCHEMA.split(", ")]
    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _answers(group: pa.Table, key_type: type, buckets: int) -> pa.Table:
    """The places of one bucket's repeated keys, packed by the bucket of their document."""
    keys, many, docs, places = [np.zeros(0, key_type)], [np.zeros(0, bool)], [], []
    settled = []
    for k, m, d, p in zip(*(group.column(x).to_pylist() for x in ("keys", "repeated", "docs", "places")), strict=True):
        own = np.frombuffer(k, key_type)
        found = unpack_ints(d, np.int64), unpack_ints(p, np.int32)
        if len(own):
            keys.append(own)
            many.append(np.unpackbits(np.frombuffer(m, np.uint8), count=len(own)).astype(bool))
            docs.append(found[0])
            places.append(found[1])
        else:
            settled.append(found)
    keys, many = np.concatenate(keys), np.concatenate(many)
    if len(keys):
        order = np.argsort(keys)
        again = many[order]
        same = keys[order[1:]] == keys[order[:-1]]
        again[1:] |= same
        again[:-1] |= same
        settled.append((np.concatenate(docs)[order[again]], np.concatenate(places)[order[again]]))
    docs, places = (np.concatenate(x) for x in zip(*settled, strict=True))
    bucket = (mix(docs.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((docs, bucket))
    parts = [order[a:b] for a, b in _stretches(bucket[order])]
    columns = [bucket[[x[0] for x in parts]] if parts else [], [pack_ints(docs[x]) for x in parts], [pack_ints(places[x]) for x in parts]]
    kinds = (pa.int64(), pa.binary(), pa.binary())
    return pa.table([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["bucket", "docs", "places"])


def _stretches(values: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each stretch of equal values."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return list(zip([0, *cuts], [*cuts, len(values)], strict=True)) if len(values) else []


def _by_document(group: pa.Table) -> pa.Table:
    """One row per document from the answers of all buckets."""
    docs = np.concatenate([unpack_ints(x, np.int64) for x in group.column("docs").to_pylist()])
    places = np.concatenate([unpack_ints(x, np.int32) for x in group.column("places").to_pylist()])
    order = np.argsort(docs, kind="stable")
    parts = [order[a:b] for a, b in _stretches(docs[order])]
    return pa.table({"doc_id": docs[[x[0] for x in parts]], "places": pa.array([places[x].tobytes() for x in parts], pa.binary())})


def repeated_places(
    rows: DataFrame, find: Callable[[pa.RecordBatch], Iterator[Found]], buckets: int, key_bytes: int = 8
) -> DataFrame:
    """``doc_id, places``: one row per document with repeated keys; ``places`` holds their positions as 32-bit integers.

    ``find`` yields (keys, doc ids, positions) arrays for an Arrow batch of
    ``rows``. With ``key_bytes=4`` only the low half of a key is compared
    within its bucket, for callers that check the answers afterwards.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in find(batch):
                if len(found[0]):
                    held.append(found)
                    size += len(found[0])
                if size >= PARCEL:
                    yield from _parcels(held, buckets, key_bytes)
                    held, size = [], 0
        if held:
            yield from _parcels(held, buckets, key_bytes)

    def answer(group: pa.Table) -> pa.Table:
        return _answers(group, np.uint32 if key_bytes == 4 else np.uint64, buckets)

    parcels = rows.mapInArrow(ask, PARCEL_SCHEMA)
    answers = parcels.groupBy("bucket").applyInArrow(answer, "bucket long, docs binary, places binary")
    return answers.groupBy("bucket").applyInArrow(_by_document, "doc_id long, places binary")
