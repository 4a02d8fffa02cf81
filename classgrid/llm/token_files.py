"""Tokenized corpora as compact binary files that any document can be read from by range.

A file holds the ids of consecutive documents as blocks of ``BLOCK`` ids. Each
block stores its smallest id, the other ids as differences of a fixed bit
width that fits most of them, and the few larger ones as exceptions; the byte
offsets of the blocks stand at the end of the file:

    block:  smallest id u32 | ids u16 | exceptions u16 | width u8 | packed differences |
            exception places u16 ... | exception ids u32 ...
    end:    block offsets u64 ... | number of blocks u64

All integers are little-endian. Each writing task makes files with new names,
and only the index, committed by Spark, says which of them count. A task that
is run again therefore leaves no half-written or doubled data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from classgrid.llm.encoding import default_tokenizer, encoder
from classgrid.llm.files import file_system
from classgrid.session import work_path
from classgrid.sources.tables import table

BLOCK = 1024
FITTING_PERCENT = 98
HELD_IDS = 1_000_000
TASK_IDS = 4_000_000  # that one task reads back
HEAD = np.dtype([("least", "<u4"), ("n", "<u2"), ("n_exceptions", "<u2"), ("width", "u1")])
INDEX_SCHEMA = "part int, file string, doc_id long, at long, n_tokens long"


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most ``BLOCK`` ids."""
    least = ids.min()
    above = ids - least
    width = int(np.percentile(above, FITTING_PERCENT, method="higher")).bit_length()
    late = np.flatnonzero(above >> np.uint32(width)) if width < 32 else np.zeros(0, int)
    fitting = above.copy()
    fitting[late] = 0
    bits = np.unpackbits(fitting.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width :]
    head = np.array([(least, len(ids), len(late), width)], HEAD)
    return head.tobytes() + np.packbits(bits).tobytes() + late.astype("<u2").tobytes() + ids[late].astype("<u4").tobytes()


def unpack_block(raw: memoryview) -> np.ndarray:
    """The ids of the block that ``raw`` begins with."""
    least, n, n_late, width = (int(x) for x in np.frombuffer(raw, HEAD, 1)[0])
    at, size = HEAD.itemsize, (n * width + 7) // 8
    bits = np.zeros((n, 32), np.uint8)
    bits[:, 32 - width :] = np.unpackbits(np.frombuffer(raw, np.uint8, size, at), count=n * width).reshape(n, width)
    ids = np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32) + np.uint32(least)
    at += size
    ids[np.frombuffer(raw, "<u2", n_late, at)] = np.frombuffer(raw, "<u4", n_late, at + 2 * n_late)
    return ids


class Writer:
    """Appends ids to one file; ``close`` writes the block offsets."""

    def __init__(self, path: str):
        system, inner = file_system(path)
        self.file, self.held, self.n_held, self.n_ids, self.starts = system.open_output_stream(inner), [], 0, 0, []

    def add(self, ids: bytes) -> int:
        """Append ids given as little-endian 32-bit integers; returns the place of the first."""
        at = self.n_ids
        self.held.append(ids)
        self.n_held += len(ids) // 4
        self.n_ids += len(ids) // 4
        if self.n_held >= HELD_IDS:
            self._flush(BLOCK)
        return at

    def _flush(self, least: int) -> None:
        ids = np.frombuffer(b"".join(self.held), np.uint32)
        end = len(ids) // least * least
        for i in range(0, end, BLOCK):
            self.starts.append(self.file.tell())
            self.file.write(pack_block(ids[i : min(i + BLOCK, end)]))
        self.held, self.n_held = [ids[end:].tobytes()], len(ids) - end

    def close(self) -> None:
        self._flush(1)
        self.file.write(np.array([*self.starts, len(self.starts)], "<u8").tobytes())
        self.file.close()


class Reader:
    """Reads ranges of ids from one file."""

    def __init__(self, path: str):
        system, inner = file_system(path)
        self.file = system.open_input_file(inner)
        size = self.file.size()
        n = int(np.frombuffer(self.file.read_at(8, size - 8), "<u8")[0])
        self.starts = np.append(np.frombuffer(self.file.read_at(8 * n, size - 8 * (n + 1)), "<u8"), size - 8 * (n + 1)).astype(np.int64)

    def ids(self, at: int, n: int) -> np.ndarray:
        """The ids from place ``at`` on, ``n`` of them, from only those blocks that hold them."""
        if not n:
            return np.zeros(0, np.uint32)
        first, last = at // BLOCK, (at + n - 1) // BLOCK
        begin = self.starts[first]
        raw = memoryview(self.file.read_at(int(self.starts[last + 1] - begin), int(begin)))
        blocks = [unpack_block(raw[self.starts[i] - begin :]) for i in range(first, last + 1)]
        return np.concatenate(blocks)[at - first * BLOCK :][:n]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Encode every ``text`` of ``docs`` into token files under ``folder``, in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Null document ids come first, and rows that share an id are all kept,
    ordered by text. Only ``doc_id`` and ``text`` are read. Returns the
    stored index: ``part, file, doc_id, at, n_tokens``, where ``part`` numbers
    the files in order and ``at`` is the document's first id in its file.
    """
    path = tokenizer or default_tokenizer()
    end = np.array([end_id], np.uint32).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer = encoder(path).encode, None
        part, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.tokens"
        for batch in batches:
            writer = writer or Writer(f"{folder}/{name}")
            sizes, places = [], []
            for text in batch.column("text"):
                ids = encode(text.as_py() or "") + end
                sizes.append(len(ids) // 4)
                places.append(writer.add(ids))
            n = batch.num_rows
            columns = [pa.array([part] * n, pa.int32()), pa.array([name] * n), batch.column("doc_id"), pa.array(places, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "file", "doc_id", "at", "n_tokens"])
        if writer:
            writer.close()

    system, inner = file_system(folder)
    system.create_dir(inner, recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the indexed documents, read from their files.

    ``start`` counts the ids of all documents before this one in the whole
    corpus; ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, open_name = None, None
        for batch in batches:
            files, at, sizes = (batch.column(x).to_pylist() for x in ("file", "at", "n_tokens"))
            i = 0
            while i < len(files):
                # Neighbours in a file are read in one go, about HELD_IDS ids at a time.
                j = i + 1
                while j < len(files) and files[j] == files[i] and at[j] == at[j - 1] + sizes[j - 1] and at[j] - at[i] < HELD_IDS:
                    j += 1
                if files[i] != open_name:
                    reader, open_name = Reader(f"{folder}/{files[i]}"), files[i]
                raw = reader.ids(at[i], at[j - 1] + sizes[j - 1] - at[i]).tobytes()
                ids = [raw[4 * (a - at[i]) : 4 * (a - at[i] + n)] for a, n in zip(at[i:j], sizes[i:j], strict=True)]
                rows = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("start"), rows.column("n_tokens"), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                i = j

    # One row per file; the sum over the files before it turns places in a file into places in the corpus.
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("held"))
    before = F.coalesce(F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = index.join(files.select("file", before.alias("before")), "file").withColumn("start", F.col("before") + F.col("at"))
    tasks = (index.agg(F.sum("n_tokens")).first()[0] or 0) // TASK_IDS + 1
    dealt = placed.select("file", "at", "doc_id", "start", "n_tokens").repartition(tasks, "file", F.floor(F.col("at") / HELD_IDS))
    return dealt.sortWithinPartitions("file", "at").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into files, read the files back, and return each document's place, length and CRC-32 of its ids."""
    folder = work_path(spark, "token-files")
    index = write_token_files(table(spark, data_dir, "documents"), folder)
    return read_token_files(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
