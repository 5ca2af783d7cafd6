"""Words and word runs of whole texts as numpy arrays.

Texts arrive as Arrow string arrays.  Their bytes are scanned with array operations
only: word borders come from a byte table, and the hash of any word or run of words is
the difference of two running sums, so no Python string is made per word.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD1342543DE82EF95)
SPACES = b" \t\n\x0b\x0c\r"
#: Bytes that are hashed at a time.
HASHED = (1 << 16) - 1


class Words(NamedTuple):
    """Words of one block of texts.

    ``start`` and ``end`` are byte positions in ``data``; words of text ``i`` are those
    from ``first[i]`` up to ``first[i + 1]``; text ``i`` begins at byte ``offset[i]``.
    """

    data: np.ndarray
    offset: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def sorted_groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by ``keys`` (the first one leads), and where each group of equal
    keys begins in that order."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys:
        s = k[order]
        new[1:] |= s[1:] != s[:-1]
    return order, np.flatnonzero(new)


class Scanner:
    """Scans blocks of texts; one per task, since it keeps the tables of powers."""

    def __init__(self, lower: bool = False, separators: bytes = SPACES):
        self.letter = mix(np.arange(1, 257, dtype=np.uint64))
        if lower:
            self.letter[65:91] = self.letter[97:123]
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def powers(self, base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``n`` powers of ``base`` and of its inverse modulo 2**64."""
        old = self.tables.get(int(base))
        if old is None or len(old[0]) < n:
            size = max(n, 1 << 16)
            rows = []
            for b in (int(base), pow(int(base), -1, 1 << 64)):
                p = np.full(size, b, np.uint64)
                p[0] = 1
                rows.append(np.cumprod(p))
            old = self.tables[int(base)] = (rows[0], rows[1])
        return old[0][:n], old[1][:n]

    def span_hash(self, values: np.ndarray, base: np.uint64, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ``values[start:end]`` for many spans at once."""
        up, down = self.powers(base, len(values) + 1)
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=total[1:])
        return mix((total[end] - total[start]) * down[start])

    def byte_hash(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes ``data[start:end]`` of many spans in rising order that don't
        overlap.  Hashing takes dozens of bytes for each byte of text, so few are hashed at a time."""
        found, at = np.empty(len(start), np.uint64), 0
        while at < len(start):
            to = max(at + 1, int(np.searchsorted(end, start[at] + HASHED, "right")))
            values = self.letter[data[start[at]:end[to - 1]]]
            found[at:to] = self.span_hash(values, BYTE_BASE, start[at:to] - start[at], end[at:to] - start[at])
            at = to
        return found

    def words(self, texts: pa.Array) -> Words:
        data, offset = text_bytes(texts)
        inside = self.inside[data]
        first_byte, last_byte = inside.copy(), inside.copy()
        first_byte[1:] &= ~inside[:-1]
        last_byte[:-1] &= ~inside[1:]
        cut = offset[1:-1][(offset[1:-1] > 0) & (offset[1:-1] < len(data))]
        first_byte[cut] = inside[cut]
        last_byte[cut - 1] = inside[cut - 1]
        start, end = np.flatnonzero(first_byte), np.flatnonzero(last_byte) + 1
        return Words(data, offset, np.searchsorted(start, offset), start, end,
                     self.byte_hash(data, start, end))

    def runs(self, words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``length`` words that begin at each word, and whether they all
        lie in one text."""
        n = len(words.hash)
        start = np.arange(n)
        stop = np.repeat(words.first[1:], np.diff(words.first))
        return (self.span_hash(words.hash, WORD_BASE, start, np.minimum(start + length, stop)),
                start + length <= stop)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and the offset of each text in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offset = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offset[0]:offset[-1]], offset - offset[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one longer
    text: the scan's working arrays then stay small whatever the batch size."""
    for batch in batches:
        _, offset = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offset, offset[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
