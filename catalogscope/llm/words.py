"""Words of whole Arrow string columns as 64-bit hashes, without a Python loop over rows.

A column's UTF-8 bytes stay in one buffer. Spans of that buffer (words, lines,
substrings) are hashed from one running sum, so the cost is a few array passes
over the bytes whatever the number of spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the 8-byte-per-character work arrays.
BLOCK_BYTES = 1 << 19
#: Bytes of text handled together by the operators. The work arrays take tens of times as much, in each worker of an executor.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                powers = np.full(n, base, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))


_powers = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that their order looks random (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the start of each row in them, with the total length last; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    starts = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[starts[0] : starts[-1]]
    return data, starts - starts[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one longer row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(at, end - at)
        at = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_mask(data: np.ndarray) -> np.ndarray:
    """True for each byte outside white space (space, tab, line feed, vertical tab, form feed, return)."""
    return _IN_WORD[data]


def spans_of(mask: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of True; a run ends where its row ends."""
    if not len(mask):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    first = mask.copy()
    first[1:] &= ~mask[:-1]
    last = mask.copy()
    last[:-1] &= ~mask[1:]
    cuts = starts[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(mask))]
    first[cuts] = mask[cuts]
    last[cuts - 1] = mask[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class Substrings:
    """Hashes of any substrings of one buffer, from a running sum over its bytes."""

    def __init__(self, data: np.ndarray) -> None:
        _powers.reach(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * _powers.up[: len(data)], out=self.sums[1:])

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * _powers.down[begin] + (end - begin).astype(np.uint64))


def blocks(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Iterator[tuple[slice, int, Substrings]]:
    """Consecutive spans that lie within about ``BLOCK_BYTES``, where their bytes start, and these bytes' hashes."""
    at = 0
    while at < len(begin):
        low = int(begin[at])
        stop = max(at + 1, int(np.searchsorted(end, low + BLOCK_BYTES, side="right")))
        yield slice(at, stop), low, Substrings(data[low : end[stop - 1]])
        at = stop


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes. Spans are in order and don't overlap."""
    out = np.empty(len(begin), dtype=np.uint64)
    for part, low, substrings in blocks(data, begin, end):
        out[part] = substrings.hashes(begin[part] - low, end[part] - low)
    return out


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and for each row where its words start, with the total last."""
    begin, end = spans_of(word_mask(data), starts)
    return span_hashes(data, begin, end), np.searchsorted(begin, starts)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words, over row borders too."""
    joined = np.full(max(0, len(hashes) - width + 1), width, dtype=np.uint64)
    for i in range(width):
        joined = joined * np.uint64(_BASE) + hashes[i : i + len(joined)]
    return mix(joined)


def distinct(values: np.ndarray) -> np.ndarray:
    found = np.sort(values)
    new = np.ones(len(found), dtype=bool)
    np.not_equal(found[1:], found[:-1], out=new[1:])
    return found[new]


def shingle_sets(hashes: np.ndarray, rows: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each row its distinct shingles of ``width`` words as sorted hashes.

    A row with fewer words gives its whole sequence as one shingle, and a row
    without words an empty set.
    """
    joined = shingles(hashes, width)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        yield distinct(joined[a : b - width + 1]) if b - a >= width else shingles(hashes[a:b], max(1, b - a))
