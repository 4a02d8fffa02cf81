"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Hashes are polynomials over 2**64 with an odd base,
so the hash of any run of words comes from two prefix sums. Texts are taken
in slices of about ``SLICE_BYTES`` (always whole texts), which bounds the
memory of a task whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000
MASK = (1 << 64) - 1
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
# As LOWER, with ASCII signs as white space.
LOWER_UNSIGNED = np.where([x < 128 and not chr(x).isalnum() for x in range(256)], np.uint8(0x20), LOWER)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))
BYTE_CODES[SPACE] = 0
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` over 2**64; tables are kept and grow as needed."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(1 << max(n, 1).bit_length(), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


@dataclass
class Words:
    """The words of some texts: hashes, byte spans in ``data``, and for text i the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def places(self) -> np.ndarray:
        """Each word's place in its own text, from 0."""
        return np.arange(len(self.hashes)) - np.repeat(self.first[:-1], self.counts)

    def runs(self, length: int, at: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the runs of ``length`` words that start at the words ``at`` (by default every word that a run fits behind)."""
        at = self.fitting(length) if at is None else at
        n = len(self.hashes)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * powers(WORD_BASE, n), out=sums[1:])
        return mix((sums[at + length] - sums[at]) * powers(inverse(WORD_BASE), n + 1)[at])

    def fitting(self, length: int) -> np.ndarray:
        """Indexes of the words that start a run of ``length`` words within their text."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))
        return np.flatnonzero(left >= length)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column without copying, and each text's offsets in them; null texts are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, letters: np.ndarray | None = None) -> Words:
    """All words of a text column; ``letters`` gives what each byte counts as, such as ``LOWER``."""
    data, offsets = text_bytes(texts)
    if letters is not None:
        data = letters[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges + 1]  # texts lie side by side: a word also ends where its text does
    stops[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if len(starts):
        codes = BYTE_CODES[data] * powers(BYTE_BASE, len(data))
        hashes = mix(np.add.reduceat(codes, starts) * powers(inverse(BYTE_BASE), len(data))[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``limit`` bytes in ``column`` each, at least one row."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def pack_ints(values: np.ndarray) -> bytes:
    """Integers as byte planes: first all lowest bytes, then the next. Planes of equal bytes all but vanish when Spark compresses a shuffle."""
    values = np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack_ints(blob: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(size, -1).T).view(kind).ravel()
