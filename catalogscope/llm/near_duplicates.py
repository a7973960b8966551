"""Near-duplicate documents by bottom-k MinHash sketches and exact Jaccard similarity.

One hash function orders all shingles at random, and a document's sketch holds its
smallest hashes. Documents with equal shingle sets are one item from the start.
Inverted lists of retained hashes, four to a key, give the pairs that overlap, the
sketch of a pair's union estimates its similarity, and the full shingle sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from catalogscope.llm.components import clusters, narrowed
from catalogscope.llm.words import lower_ascii, mix, shingle_sets, slices, text_bytes, words
from catalogscope.session import checkpoint_root

#: Smallest hashes that estimate a pair's similarity.
SKETCH = 64
#: Smallest hashes from which keys are made, between half of this and all of it for larger sets.
RETAINED = 1024
#: Keys of each document and retained hashes in a key. At a similarity of 0.8, two documents share a key with probability 0.99997.
KEYS, JOINED = 20, 4
_ORDERS = mix(np.arange(1, KEYS * JOINED + 1, dtype=np.uint64)) | np.uint64(1)
#: Flipped in each hash of a sketch, so that Spark sorts the signed values in the order of the hashes.
_TOP_BIT = np.uint64(1 << 63)


def _level(size: float) -> int:
    """How often the range of hashes is halved so that about ``RETAINED`` of ``size`` lie in it."""
    return max(0, math.ceil(math.log2(max(size, 1) / RETAINED)))


def _keys(sets: list[np.ndarray], threshold: int) -> pa.ListArray:
    """The keys of each sorted set of hashes.

    Each key joins ``JOINED`` retained hashes, each the first in an order of its own.
    Sets retain the hashes below a limit that their size gives. A size near the next
    limit gives the keys of both, so that similar sets always have one in common.
    """
    retained, counts = [], []
    for hashes in sets:
        levels = {_level(len(hashes)), _level(len(hashes) * threshold / 100)} if len(hashes) else ()
        retained += [hashes[: max(1, np.searchsorted(hashes, np.uint64((1 << 64 - level) - 1)))] for level in levels]
        counts.append(len(levels) * KEYS)
    keys = np.empty((len(retained), KEYS), dtype=np.uint64)
    if retained:
        flat = np.concatenate(retained)
        first = np.append(0, np.cumsum([len(r) for r in retained]))[:-1]
        for k in range(KEYS):
            key = np.full(len(retained), k, dtype=np.uint64)
            for order in _ORDERS[k * JOINED : (k + 1) * JOINED]:
                key = mix(key + np.minimum.reduceat(flat * order, first))
            keys[:, k] = key
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(keys.ravel().view(np.int64)))


def _sketches(docs: DataFrame, width: int, threshold: int) -> DataFrame:
    """Per row ``doc, version`` and ``size``, two fingerprints, the sketch and the keys of its shingle set."""
    schema = docs.select("doc", "version").schema.add("size", "long").add("print1", "long").add("print2", "long")
    schema = schema.add("sketch", ArrayType(LongType())).add("keys", ArrayType(LongType()))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, starts = text_bytes(part.column("text"))
                sets = list(shingle_sets(*words(lower_ascii(data), starts), width))
                size = np.array([len(s) for s in sets], dtype=np.int64)
                flat = np.concatenate(sets)
                cuts = np.append(0, np.cumsum(size))
                prints = []
                for salt in (1, 2):
                    sums = np.append(np.uint64(0), np.cumsum(mix(flat + np.uint64(salt))))
                    prints.append(pa.array((sums[cuts[1:]] - sums[cuts[:-1]]).view(np.int64)))
                cuts = np.append(0, np.cumsum(np.minimum(size, SKETCH)))
                sketch = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array((np.concatenate([s[:SKETCH] for s in sets]) ^ _TOP_BIT).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("version"), pa.array(size), *prints, sketch, _keys(sets, threshold)], schema.names)

    return docs.mapInArrow(gather, schema)


def near_duplicates(docs: DataFrame, width: int = 5, threshold: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs outside ASCII white space with A-Z lower-cased. Two documents
    are linked if the sets of their ``width``-word shingles have a Jaccard
    similarity of at least ``threshold`` percent; a shorter text is one shingle.
    ``component_id`` is the smallest key reachable over links, and the document
    that has it is ``kept``. A text without words is linked with nothing. Each
    repeated row gets its own, equal, result. A null key never names a component
    if another document of it has a key; a document without one is kept if alone.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    sets = _sketches(docs, width, threshold).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    prints = ["print1", "print2"]
    classes = sets.where("size > 0").groupBy(*prints).agg(F.min("row").alias("item"), F.min("doc").alias("lowest"))
    items = sets.join(classes.select("item"), F.col("row") == F.col("item"), "left_semi").withColumnRenamed("row", "item")

    def likely(pairs: DataFrame) -> DataFrame:
        sketch = items.select("item", "sketch")
        both = pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
        union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
        common = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
        margin = 5 * math.sqrt(threshold * (100 - threshold) / SKETCH)
        return both.where(100 * common >= (threshold - margin) * F.size(union)).select("a", "b")

    def texts(wanted: DataFrame) -> DataFrame:
        wanted = items.join(wanted, "item").select("item", "doc", "version").checkpoint()
        return narrowed(docs, wanted, "doc", "version").join(wanted, ["doc", "version"]).select("item", "text").dropDuplicates(["item"])

    def shingled(column: pa.ChunkedArray) -> list[np.ndarray]:
        data, starts = text_bytes(column)
        return list(shingle_sets(*words(lower_ascii(data), starts), width))

    found = clusters(items.select(F.explode("keys").alias("key"), "item", "size"), threshold, texts, shingled, likely)
    named = classes.join(found.withColumnRenamed("node", "item"), "item", "left").withColumn("component", F.coalesce("component", "item"))
    lowest = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = named.join(lowest, "component").select(*prints, "component_id")
    return (
        sets.select("doc", "size", *prints)
        .join(named, prints, "left")
        .select(
            F.col("doc").alias(key),
            F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "doc").alias("component_id"),
            (F.col("doc").eqNullSafe(F.coalesce("component_id", "doc"))).alias("kept"),
        )
    )
