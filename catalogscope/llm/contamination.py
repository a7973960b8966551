"""Benchmark items that occur inside training documents.

An item is short and a document may be long, so their Jaccard similarity says
little. Searched for is containment: the share of the item's shingles that the
document has. Items are partitioned by size, and each keeps the smallest of its
MinHash-ordered hashes, as many as its size needs: a document that contains enough of the
item has at least one of them. Documents are scanned once, probe these hashes,
and the full shingle sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from catalogscope.llm.words import distinct, lower_ascii, shingle_sets, shingles, slices, text_bytes, words

#: Items sent to every task at once. More items are searched in further blocks, each with its own scan.
BLOCK_ITEMS = 50_000


@dataclass
class _Partition:
    """Items of one shingle width whose sizes lie within a factor of two."""

    width: int
    smallest: int
    bound: np.uint64  # no retained hash is larger
    keys: np.ndarray  # retained hashes in order, and the item of each
    items: np.ndarray


def _index(texts: list[str], width: int, threshold: int) -> tuple[list[np.ndarray], list[_Partition]]:
    hashes, rows = words(*_lowered(pa.array(texts, pa.string())))
    sets = list(shingle_sets(hashes, rows, width))
    groups: dict[tuple[int, int], list[int]] = {}
    for i, n_words in enumerate(np.diff(rows).tolist()):
        if n_words:
            groups.setdefault((min(width, n_words), len(sets[i]).bit_length()), []).append(i)
    partitions = []
    for (wide, _), members in sorted(groups.items()):
        kept = [sets[i][: len(sets[i]) - math.ceil(len(sets[i]) * threshold / 100) + 1] for i in members]
        keys = np.concatenate(kept)
        order = np.argsort(keys)
        owner = np.repeat(members, [len(k) for k in kept])
        partitions.append(_Partition(wide, min(len(sets[i]) for i in members), keys.max(), keys[order], owner[order]))
    return sets, partitions


def _lowered(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, starts = text_bytes(column)
    return lower_ascii(data), starts


def _find(hashes: np.ndarray, rows: np.ndarray, sets: list[np.ndarray], partitions: list[_Partition], threshold: int) -> Iterator[tuple[int, int, int]]:
    """Row, item and number of shared shingles of each item that a row contains."""
    row_of = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    joined: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    candidates: set[tuple[int, int, int]] = set()
    for p in partitions:
        if p.width not in joined:
            every = shingles(hashes, p.width)
            joined[p.width] = every, row_of[: len(every)] == row_of[p.width - 1 :]
        every, inside = joined[p.width]
        low = np.flatnonzero((every <= p.bound) & inside)
        first = np.searchsorted(p.keys, every[low])
        hit = p.keys[first] == every[low]
        low, first = low[hit], first[hit]
        last = np.searchsorted(p.keys, every[low], side="right")
        count = last - first
        item = p.items[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        candidates.update(zip(np.repeat(row_of[low], count).tolist(), item.tolist(), np.full(len(item), p.width).tolist(), strict=True))
    at, own = None, None
    for row, item, width in sorted(candidates, key=lambda c: (c[0], c[2])):
        if at != (row, width):
            at, own = (row, width), distinct(joined[width][0][rows[row] : rows[row + 1] - width + 1])
        place = np.minimum(np.searchsorted(own, sets[item]), len(own) - 1)
        shared = int((own[place] == sets[item]).sum())
        if 100 * shared >= threshold * len(sets[item]):
            yield row, item, shared


def find_contamination(docs: DataFrame, items: DataFrame, width: int = 5, threshold: int = 80, text: str = "text", key: str = "doc_id", item_text: str = "text", item_key: str = "item_id") -> DataFrame:
    """Pairs of a document and an item of which it has at least ``threshold`` percent of the shingles.

    Returns ``key, item_key, n_shared, n_shingles``. Words are runs outside ASCII
    white space with A-Z lower-cased; an item of fewer than ``width`` words is one
    shingle, found wherever these words follow each other. Items and texts that are
    null or without words match nothing. Repeated documents and items each give
    their own rows.
    """
    blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    placed = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text"), F.pmod(F.xxhash64(item_text), F.lit(blocks)).alias("block"))
    schema = docs.select(key).schema.add(item_key, items.schema[item_key].dataType).add("n_shared", LongType()).add("n_shingles", LongType())
    item_type = pa.array([], pa.int64()).type
    found = []
    for block in range(blocks):
        rows = placed.where(F.col("block") == block).select("item", "text").toArrow()
        item_type = rows.schema.field("item").type
        sets, partitions = _index(rows["text"].to_pylist(), width, threshold)
        shared = docs.sparkSession.sparkContext.broadcast((rows["item"].combine_chunks(), sets, partitions))

        def search(batches: Iterator[pa.RecordBatch], shared=shared, item_type=item_type) -> Iterator[pa.RecordBatch]:
            ids, sets, partitions = shared.value
            for batch in batches:
                for part in slices(batch, text):
                    pairs = list(_find(*words(*_lowered(part.column(text))), sets, partitions, threshold))
                    row, item, common = (np.array(x, dtype=np.int64) for x in (zip(*pairs, strict=True) if pairs else ((), (), ())))
                    size = np.array([len(sets[i]) for i in item.tolist()], dtype=np.int64)
                    yield pa.RecordBatch.from_arrays([part.column(key).take(pa.array(row)), pa.array(ids.take(pa.array(item)), item_type), pa.array(common), pa.array(size)], schema.names)

        found.append(docs.select(key, text).mapInArrow(search, schema))
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result
