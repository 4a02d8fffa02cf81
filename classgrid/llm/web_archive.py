"""WARC archives of web pages with a two-level index of their captures.

Archives hold one gzip member per record, so any record can be read by its
byte range. Pages whose payload was archived before become short revisit
records. The capture index lists all records by their URL with the host
reversed (``org,example,www)/page``), so pages of a site lie together. It is
kept in compressed blocks; each block's first and last key form the sparse
directory that a search goes through before it opens a block, searches it by
bisection, and reads byte ranges from the archives.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgrid.llm.files import file_system
from classgrid.session import work_path
from classgrid.sources.tables import table

LEAST_REVISIT_BYTES = 100
BLOCK_CAPTURES = 1000
FILE_BYTES = 256_000_000
RANGE_BYTES = 4_000_000
TASK_BYTES = 16_000_000  # of archives, as stored, that one task reads
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_SCHEMA = "url_key string, file string, at long, size long"
RECORD_SCHEMA = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def url_key(url: str | None) -> str:
    """``http://www.example.org/a?b`` as ``org,example,www)/a?b``; text without a host stays as it is."""
    scheme, found, rest = (url or "").partition("://")
    if not found:
        return scheme
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


def _record_id(page_id: int | None) -> str:
    """A UUID that carries the page id; the highest bit marks a missing one."""
    return uuid.UUID(int=1 << 127 if page_id is None else page_id & (1 << 64) - 1).urn


def _page_id(record_id: str) -> int | None:
    value = uuid.UUID(record_id.strip("<>")).int
    return None if value >> 127 else value - (1 << 64) * (value >> 63)


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; with ``refers_to`` a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_record_id(page_id)}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {''.join(quote(x) if x < ' ' else x for x in url)}")
    lines.append(f"WARC-Payload-Digest: sha256:{digest}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_record_id(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> tuple:
    """A row of ``RECORD_SCHEMA`` from one gzip member; a revisit's payload is null. Digests of payloads are checked."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers_to = None if response else _page_id(fields["WARC-Refers-To"])
    return _page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], size, digest, refers_to, payload if response else None


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(x.split() for x in schema.split(", ")), strict=True)
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(x, kinds[k]) for x, k in zip(columns, types, strict=True)], list(names))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive every row of ``pages`` (``page_id, url, html``) under ``folder`` and return the stored capture index.

    The payload is the html in UTF-8, empty for null. Of pages with equal
    payloads of at least ``LEAST_REVISIT_BYTES`` bytes the one with the
    smallest id is stored, and the others become revisits of it; rows that
    repeat that id are stored again. Pages with a null id are never
    revisits. ``date`` is written as the capture date of all records.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    large = hashed.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    # Only payloads that several pages share meet the page rows again, and then without the html.
    shared = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(shared, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = file_system(folder)
        file, at = None, 0
        for batch in batches:
            captures = []
            for page_id, url, payload, digest, refers_to in zip(*(batch.column(x) for x in ("page_id", "url", "html", "digest", "refers_to")), strict=True):
                if file is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    file, at = system.open_output_stream(f"{inner}/{name}", compression=None), 0
                url = url.as_py()
                member = warc_record(page_id.as_py(), url, payload.as_py(), digest.as_py(), refers_to.as_py(), date)
                file.write(member)
                captures.append((url_key(url), name, at, len(member)))
                at += len(member)
                if at >= FILE_BYTES:
                    file.close()
                    file = None
            yield _table(captures, CAPTURE_SCHEMA)
        if file is not None:
            file.close()

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK_CAPTURES):
                part = batch.slice(i, BLOCK_CAPTURES)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(part)
                keys = part.column("url_key")
                yield _table([(keys[0].as_py(), keys[-1].as_py(), sink.getvalue().to_pybytes())], "first_key string, last_key string, captures binary")

    system, inner = file_system(folder)
    system.create_dir(inner, recursive=True)
    decided = hashed.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to")
    decided.mapInArrow(write, CAPTURE_SCHEMA).write.parquet(f"{folder}/captures")
    captures = pages.sparkSession.read.parquet(f"{folder}/captures")
    ordered = captures.repartitionByRange("url_key", "file", "at").sortWithinPartitions("url_key", "file", "at")
    ordered.mapInArrow(block, "first_key string, last_key string, captures binary").write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def find_captures(index: DataFrame, urls: list[str] | None = None) -> DataFrame:
    """The index entries of ``urls``, or all entries; unknown URLs give none.

    Only blocks whose key range in the directory holds a wanted key are
    opened. The list travels to every task, so it should stay small.
    """
    wanted = None if urls is None else sorted({url_key(x) for x in urls})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, raw in zip(*(batch.column(x) for x in ("first_key", "last_key", "captures")), strict=True):
                if wanted is not None:
                    here = wanted[bisect_left(wanted, first.as_py()) : bisect_right(wanted, last.as_py())]
                    if not here:
                        continue
                block = pa.ipc.open_stream(raw.as_buffer()).read_all().combine_chunks().to_batches()[0]
                if wanted is None:
                    yield block
                    continue
                keys = block.column("url_key").to_pylist()
                for key in here:
                    start, end = bisect_left(keys, key), bisect_right(keys, key)
                    if start < end:
                        yield block.slice(start, end - start)

    if wanted:
        index = index.where((F.col("first_key") <= wanted[-1]) & (F.col("last_key") >= wanted[0]))
    return index.mapInArrow(search, CAPTURE_SCHEMA)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The archived records of index entries, as ``RECORD_SCHEMA``; neighbours in a file are fetched in one range."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = file_system(folder)
        file, name = None, None
        for batch in batches:
            files, at, sizes = (batch.column(x).to_pylist() for x in ("file", "at", "size"))
            i = 0
            while i < len(files):
                j = i + 1
                while j < len(files) and files[j] == files[i] and at[j] == at[j - 1] + sizes[j - 1] and at[j] - at[i] < RANGE_BYTES:
                    j += 1
                if files[i] != name:
                    file, name = system.open_input_file(f"{inner}/{files[i]}"), files[i]
                raw = file.read_at(at[j - 1] + sizes[j - 1] - at[i], at[i])
                yield _table([parse_record(raw[a - at[i] : a - at[i] + n]) for a, n in zip(at[i:j], sizes[i:j], strict=True)], RECORD_SCHEMA)
                i = j

    tasks = (captures.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES + 1
    dealt = captures.repartition(tasks, "file", F.floor(F.col("at") / RANGE_BYTES))
    return dealt.sortWithinPartitions("file", "at").mapInArrow(read, RECORD_SCHEMA)


def archived_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, find every capture through the index and read its record back from the archives."""
    folder = work_path(spark, "archives")
    index = write_archives(table(spark, data_dir, "pages"), folder)
    return read_records(find_captures(index), folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
