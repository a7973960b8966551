"""A set of 64-bit hashes as bits, small enough for every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter at least and at most, 128 KB and 32 MB. More hashes than it has room for let more others through, but none is lost.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 28
#: Bits for each hash that is expected.
ROOM = 32
#: Bytes of the bitmaps that Spark aggregates.
_BUCKET_BYTES = 4096


def hash_filter(hashes: DataFrame, expected: int) -> np.ndarray:
    """The bits at the hashes, a DataFrame's only column, modulo the filter's size. That is bounded, so it may be collected and broadcast."""
    size = min(max(LEAST_BITS, 1 << (ROOM * expected).bit_length()), MOST_BITS)
    place = F.pmod(F.col(hashes.columns[0]), F.lit(size)) + 1
    buckets = hashes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    bits = np.zeros(size // 8, dtype=np.uint8)
    for bucket, bitmap in buckets.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).toLocalIterator():
        bits[(bucket - 1) * _BUCKET_BYTES : bucket * _BUCKET_BYTES] = np.frombuffer(bitmap, dtype=np.uint8)
    return bits


def may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are surely not in the set."""
    place = hashes & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
