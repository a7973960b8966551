"""Near-duplicate lines of a corpus, of which one stays.

Equal lines are one item. Of each other line all character shingles are MinHashed,
and every five MinHash values form a band's key. Lines that share a key are compared
by the Jaccard similarity of their shingles; what is similar is joined by
distributed union-find, and only the first line of each component stays in its document.

Nearly all keys belong to one line only. They are dealt out in arrays, many to a row,
because a row for each would take twice the room of the keys and lines themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from catalogscope.llm.components import SKETCH, clusters_around, narrowed, near_sketches
from catalogscope.llm.words import Substrings, distinct, mix, slices, span_hashes, spans_of, text_bytes, word_mask
from catalogscope.session import fresh_shared_dir

#: Characters of a shingle. One changed character changes as many shingles, so longer ones would tell short lines apart.
SHINGLE = 5
#: Bands, and MinHash values in each. At a similarity of 0.8, two lines share a band's key with probability 0.33, and at least one of 26 with 0.99997.
BANDS, JOINED = 26, 5
#: Lines whose keys a task deals out together.
DEALT = 1 << 16
_ORDERS = mix(np.arange(1, 2 * BANDS * JOINED + 1, dtype=np.uint64)) | np.uint64(1)
_LOW_HALF, _HALF = np.uint64(0xFFFFFFFF), np.uint64(32)


def _shingles(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the spans, and where each span's start; a shorter span is one shingle."""
    edges = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # where characters start
    begin, end = np.searchsorted(edges, begin), np.searchsorted(edges, end)
    count = np.maximum(1, end - begin - SHINGLE + 1)
    first = np.cumsum(count) - count
    at = np.repeat(begin - first, count) + np.arange(count.sum())
    return Substrings(data).hashes(edges[at], edges[np.minimum(at + SHINGLE, np.repeat(end, count))]), np.append(first, count.sum())


def _min_hashes(hashes: np.ndarray, first: np.ndarray, values: int) -> np.ndarray:
    """The MinHash values of each line, one row for each, from its shingles' hashes.

    In each turn a shingle offers a number to one value, chosen by its hash, and the
    smallest of the earliest turn stays. Long lines have all their values after a few
    turns. If random choices leave some out, each value gets a turn of its own at last.
    """
    empty = np.uint64(2**64 - 1)
    low = np.full((len(first) - 1, values), empty)
    line = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for turn, order in enumerate(_ORDERS):
        if not len(line):
            break
        drawn = hashes * order
        value = ((drawn >> _HALF) * np.uint64(values) >> _HALF).astype(np.int64) if turn < values else turn - values
        np.minimum.at(low.reshape(-1), line * values + value, (drawn & _LOW_HALF) | np.uint64(turn << 32))
        left = (low == empty).any(axis=1)[line]
        hashes, line = hashes[left], line[left]
    return low


def _band_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The keys of each line, one row for each."""
    low = _min_hashes(hashes, first, BANDS * JOINED).reshape(-1, BANDS, JOINED)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), low.shape[:2])
    for i in range(JOINED):
        keys = mix(keys + low[:, :, i])
    return keys


def _sketch(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The two numbers of each line's sketch."""
    low = mix(_min_hashes(hashes, first, 64))
    return [np.packbits((low >> np.uint64(i) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64).ravel() for i in range(len(SKETCH))]


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of the batches with their bytes and rows' starts, and begin, end and hash of each line with a word."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, starts = text_bytes(part.column("text"))
            begin, end = spans_of(data != 0x0A, starts)
            words_before = np.append(0, np.cumsum(word_mask(data)))
            real = words_before[end] > words_before[begin]
            begin, end = begin[real], end[real]
            yield part, data, starts, begin, end, span_hashes(data, begin, end).view(np.int64)


def _places(docs: DataFrame) -> DataFrame:
    """Each line with a word as ``item``, its hash, with its document, place, bytes and sketch."""
    schema = docs.select("doc", "version").schema.add("place", LongType()).add("item", LongType()).add("size", LongType())
    for name in SKETCH:
        schema = schema.add(name, LongType())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, starts, begin, end, items in _split(batches):
            row = np.searchsorted(starts, begin, side="right") - 1
            feeds_before = np.append(0, np.cumsum(data == 0x0A))
            columns = [part.column(c).take(pa.array(row)) for c in ("doc", "version")]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, (feeds_before[begin] - feeds_before[starts[row]], items, end - begin, *_sketch(*_shingles(data, begin, end))))], schema.names)

    return docs.mapInArrow(place, schema)


def _texts(docs: DataFrame) -> DataFrame:
    """``item, text`` of each line with a word."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, _, begin, end, items in _split(batches):
            whole = data.tobytes()
            lines = [whole[a:b].decode() for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(lines, pa.string())], ["item", "text"])

    return docs.select("text").mapInArrow(cut, "item long, text string")


def _around(docs: DataFrame) -> DataFrame:
    """``hub, item, more``: the lines that share a key, each with the one of the smallest hash among them.

    ``more`` tells whether a third line has one of their keys. A key is known by its
    bucket and 32 bits, and buckets grow in number with the shuffle's partitions.
    """
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(items: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
        item, key = np.repeat(np.concatenate(items), BANDS), np.concatenate(keys).ravel()
        bucket = ((key >> _HALF) * np.uint64(buckets) >> _HALF).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, dtype=np.int64)
        edges = pa.array(np.append(cuts, len(bucket)), pa.int32())
        lists = [pa.ListArray.from_arrays(edges, pa.array(x[order])) for x in ((key & _LOW_HALF).astype(np.uint32).view(np.int32), item)]
        return pa.RecordBatch.from_arrays([pa.array(bucket[cuts]), *lists], ["bucket", "keys", "items"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, keys = [np.zeros(0, dtype=np.int64)], []
        for _, data, _, begin, end, items in _split(batches):
            items, once = np.unique(items, return_index=True)
            new = ~np.isin(items, np.concatenate(seen))
            once = once[new]
            seen.append(items[new])
            keys.append(_band_keys(*_shingles(data, begin[once], end[once])))
            if sum(map(len, seen)) >= DEALT:
                yield dealt(seen[1:], keys)
                seen, keys = seen[:1], []
        if keys:
            yield dealt(seen[1:], keys)

    rows = docs.select("text").mapInArrow(deal, "bucket int, keys array<int>, items array<long>").repartition("bucket")
    rows = rows.select("bucket", "items", F.posexplode("keys").alias("at", "key")).select("bucket", "key", F.col("items")[F.col("at")].alias("item"))
    same = Window.partitionBy("bucket", "key")
    rows = rows.select("item", F.min("item").over(same).alias("hub"), F.max("item").over(same).alias("high"), F.count("*").over(same).alias("lines"))
    return rows.where("hub < high").groupBy("hub", "item").agg((F.max("lines") > 2).alias("more"))


def _shingled(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The distinct shingles of each line."""
    data, starts = text_bytes(column)
    hashes, first = _shingles(data, starts[:-1], starts[1:])
    return [distinct(hashes[i:j]) for i, j in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]


def deduplicate_lines(docs: DataFrame, threshold: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents with each near-duplicate line removed but the first, and ``n_lines_removed``.

    The first line is the one in the document with the smallest key, and there the
    highest. Lines are near-duplicates if they are equal, or if their sets of 5-character
    shingles have a Jaccard similarity of at least ``threshold`` percent; chains of
    such lines are one group.
    Lines without a word always stay.
    Null texts stay null and other columns pass through (a column
    ``n_lines_removed`` is replaced). Rows that are equal in key and text are the
    same document and get the same result.
    """
    spark = docs.sparkSession
    folder = fresh_shared_dir(spark, "lines")
    docs = docs.drop("n_lines_removed")
    plain = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    _places(plain).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    lines = places.groupBy("item").agg(*(F.max(c).alias(c) for c in ("size", *SKETCH)))
    hubs = lines.select(F.col("item").alias("hub"), *(F.col(c).alias(f"hub_{c}") for c in SKETCH))
    around = _around(plain).join(lines, "item").join(hubs, "hub")
    around.select("hub", "item", "size", "more", *SKETCH, near_sketches("", "hub_").alias("near")).write.parquet(f"{folder}/around")

    def texts(wanted: DataFrame) -> DataFrame:
        return narrowed(_texts(plain), wanted.checkpoint(), "item").dropDuplicates(["item"]).checkpoint()

    found = clusters_around(spark.read.parquet(f"{folder}/around"), threshold, texts, _shingled).withColumnRenamed("node", "item")
    place = F.struct("doc", "version", "place")
    firsts = places.groupBy("item").agg(F.min(place).alias("first"), F.max(place).alias("last")).join(found, "item", "left")
    groups = firsts.groupBy(F.coalesce("component", "item").alias("group")).agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first < last")
    repeated = firsts.select("item", F.coalesce("component", "item").alias("group")).join(groups.select("group", "first"), "group")
    removed = places.select("item", "doc", "version", "place").join(repeated.select("item", "first"), "item").where(place != F.col("first"))
    removed = removed.groupBy("doc", "version").agg(F.sort_array(F.collect_set("place")).alias("gone"))

    # the document's columns stay inside one, so their names can't clash with these
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    content = F.col("row").getField(text)
    rows = rows.join(removed, F.col("row").getField(key).eqNullSafe(F.col("doc")) & (F.xxhash64(content) == F.col("version")), "left")
    # what lies between removed lines is copied as a whole, so the work grows with the lines alone
    edges = F.concat(F.array(F.lit(-1).cast("long")), "gone", F.array(F.size("lines").cast("long")))
    rows = rows.withColumn("lines", F.split(content, "\n")).withColumn("edges", edges)
    kept = F.expr("flatten(transform(sequence(1, size(gone) + 1), i -> slice(lines, cast(edges[i - 1] + 2 as int), cast(edges[i] - edges[i - 1] - 1 as int))))")
    columns = [F.when(F.col("gone").isNull(), content).otherwise(F.array_join(kept, "\n")).alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns]
    return rows.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("n_lines_removed"))
