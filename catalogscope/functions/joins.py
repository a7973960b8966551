"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df``, without running a job.

    For a file scan this is the files' size scaled by the compression factor,
    and a filter or projection never raises it, so it bounds the data from
    above.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


#: Different values of a hash that :func:`thinned_out` broadcasts at most, a few megabytes.
HASH_VALUES = 1 << 20


def thinned_out(rows: DataFrame, columns: list[str], wanted: DataFrame, wanted_columns: list[str]) -> DataFrame:
    """``rows`` without most of those whose ``columns`` are no values of ``wanted_columns``.

    Only a short hash of the wanted values is broadcast, so the broadcast is bounded
    however many there are. No wanted row is lost, and a join must still remove the
    few others; what this spares is shuffling the rest.
    """
    short = F.xxhash64(*columns).bitwiseAND(F.lit(HASH_VALUES - 1))
    hashes = wanted.select(F.xxhash64(*wanted_columns).bitwiseAND(F.lit(HASH_VALUES - 1)).alias("wanted_hash")).distinct()
    return rows.join(F.broadcast(hashes), short == F.col("wanted_hash"), "left_semi")


def broadcast_if_small(df: DataFrame, max_bytes: int) -> DataFrame:
    """Mark ``df`` for broadcast only if its estimated size is at most ``max_bytes``.

    A larger (or unknown) size leaves ``df`` unmarked, so the planner falls
    back to a shuffled join, and adaptive execution may still broadcast it
    once the real size is measured.
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df
