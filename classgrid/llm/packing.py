"""Pack tokenized documents into training sequences of a fixed length with little padding.

Documents longer than a sequence are first cut into full sequences. What is
left of each is placed by best fit, longest first: a segment tree over the
free room of the open sequences finds the one that the piece fills most
tightly. Tasks pack their own documents in blocks of a few million tokens, so
token ids never travel between tasks. In the end the emptiest sequences of a
block are cut up to fill the gaps of the others, which leaves at most one
sequence per block with padding beyond a few tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgrid.llm.encoding import default_tokenizer, encoder
from classgrid.sources.tables import table

SEQUENCE_TOKENS = 1024
BLOCK_TOKENS = 4_000_000
PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
Piece = tuple[int, int, int]  # document, first token in it, tokens


class RoomTree:
    """Open sequences by free room: a segment tree whose nodes count the sequences below them."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._count(room, 1)

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (free room, sequence) with the least room of at least ``least``, if any."""
        node = least + self.leaves
        if not self.counts[node]:
            # Climb until a right-hand neighbour holds a sequence, then go down to its leftmost one.
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.open[room].pop()


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of indexes into ``sizes`` (each 1 to ``capacity``), placed longest first, each where it fits most tightly."""
    tree, sequences = RoomTree(capacity), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, sequence = tree.take(sizes[i]) or (capacity, len(sequences))
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(i)
        if room > sizes[i]:
            tree.add(room - sizes[i], sequence)
    return sequences


def fill_gaps(sequences: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Cut up the emptiest sequences to fill the free room of the others."""
    free = lambda pieces: capacity - sum(n for _, _, n in pieces)
    by_room = sorted(((free(x), i) for i, x in enumerate(sequences)), reverse=True)
    spare = sum(room for room, _ in by_room) // capacity  # as many sequences can go
    loose = [piece for _, i in by_room[:spare] for piece in sequences[i]]
    kept = [list(sequences[i]) for _, i in by_room[spare:]]
    for (room, _), pieces in zip(by_room[spare:], kept, strict=True):
        while room and loose:
            doc, start, n = loose.pop()
            used = min(n, room)
            pieces.append((doc, start, used))
            room -= used
            if used < n:
                loose.append((doc, start + used, n - used))
    return kept


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Every token of every document in exactly one piece of one sequence of at most ``capacity`` tokens.

    A document is its ``text`` as token ids and ``end_id``; a null or empty
    text is ``end_id`` alone. Returns a row per piece: ``doc_id``, ``start``
    (the document's tokens before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence, gapless from 0. Only ``doc_id`` and ``text`` are read.
    Null and repeated ids are packed as documents of their own.
    """
    path = tokenizer or default_tokenizer()
    end = np.array([end_id], np.uint32).tobytes()

    def packed(docs: list[tuple[int | None, bytes]], first_id: int) -> tuple[pa.RecordBatch, int]:
        full, rest = [], []
        for i, (_, ids) in enumerate(docs):
            n = len(ids) // 4
            full += [[(i, start, capacity)] for start in range(0, n - capacity + 1, capacity)]
            if n % capacity:
                rest.append((i, n - n % capacity, n % capacity))
        chosen = best_fit([n for _, _, n in rest], capacity)
        sequences = full + fill_gaps([[rest[i] for i in x] for x in chosen], capacity)
        rows = []
        for sequence_id, pieces in enumerate(sequences, first_id):
            offset = 0
            for i, start, n in pieces:
                doc_id, ids = docs[i]
                rows.append((doc_id, start, n, ids[4 * start : 4 * (start + n)], len(ids) // 4, sequence_id, offset))
                offset += n
        names = [x.split()[0] for x in PIECE_SCHEMA.split(", ")]
        kinds = [pa.binary() if x == "ids" else pa.int64() for x in names]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names), first_id + len(sequences)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        next_id = TaskContext.get().partitionId() << 40
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                held.append((doc_id, encode(text.as_py() or "") + end))
                size += len(held[-1][1]) // 4
                if size >= BLOCK_TOKENS:
                    rows, next_id = packed(held, next_id)
                    yield rows
                    held, size = [], 0
        if held:
            yield packed(held, next_id)[0]

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)


def packed_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences: each piece's place in its document and sequence, with the CRC-32 of its ids."""
    pieces = pack_documents(table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
