"""How much the vocabulary of a language's sources differs, by source and by term.

Terms with the same number of occurrences in a source have the same share in it. So the
terms of a source are kept as bitmaps, one for each count, over blocks of 64 terms. Two
sources' bitmaps ANDed give how many terms have one count here and another there, and each
of these joint cells adds its number of terms times the difference of the two shares. Terms that a source lacks
are the complement of its bitmaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogscope.llm.hash_filter import hash_filter, may_contain
from catalogscope.llm.words import lower_ascii, mix, slices, span_hashes, spans_of, text_bytes
from catalogscope.session import checkpoint_root

#: Added to each count, so that no share is zero.
SMOOTHING = 5
#: Shares are in units of one part in so many.
UNITS = 1_000_000_000
#: Bytes of text whose terms are counted together before they are shuffled.
SLICE = 16 << 20

_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


def _terms(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased bytes, where each term begins and ends, its row, and its hash with the row's language."""
    data, starts = text_bytes(part.column("text"))
    data = lower_ascii(data)
    begin, end = spans_of(_LETTER[data], starts)
    row = np.searchsorted(starts, begin, side="right") - 1
    lang = part.column("lang_hash").to_numpy().view(np.uint64)
    return data, begin, end, row, mix(span_hashes(data, begin, end) ^ lang[row])


def _counted(docs: DataFrame) -> DataFrame:
    """Per term and source: ``term, source_hash, n`` occurrences and ``docs`` that have it, from each slice of the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                _, _, _, row, terms = _terms(part)
                _, first, n = np.unique(mix(terms + row.astype(np.uint64)), return_index=True, return_counts=True)
                source = part.column("source_hash").to_numpy()[row[first]]
                terms = terms[first]
                _, first, group = np.unique(mix(terms ^ source.view(np.uint64)), return_index=True, return_inverse=True)
                totals = [np.bincount(group, weights, len(first)).astype(np.int64) for weights in (n, None)]
                yield pa.RecordBatch.from_arrays([pa.array(terms[first].view(np.int64)), pa.array(source[first]), *map(pa.array, totals)], ["term", "source_hash", "n", "docs"])

    return docs.select("text", "lang_hash", "source_hash").mapInArrow(count, "term long, source_hash long, n long, docs long")


def _spelled(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """The letters of the terms that may be wanted: ``term, item``, repeated."""
    sets = docs.sparkSession.sparkContext.broadcast(wanted)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                data, begin, end, _, terms = _terms(part)
                at = np.flatnonzero(may_contain(sets.value, terms))
                distinct, first = np.unique(terms[at], return_index=True)
                text = data.tobytes()
                items = [text[begin[i] : end[i]].decode() for i in at[first].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(items, pa.string())], ["term", "item"])

    return docs.select("text", "lang_hash").mapInArrow(spell, "term long, item string")


def _share(count: str, total: str, terms: str) -> Column:
    """The smoothed share of a count in its total, exact for counts of any size."""
    wide = "cast({} as decimal(25, 0))".format
    return F.expr(f"1 + ({UNITS} * ({wide(count)} + {SMOOTHING})) div ({wide(total)} + {SMOOTHING} * {wide(terms)})")


def source_divergence(docs: DataFrame, min_docs: int = 30, best: int = 50, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """For each source of a language, how far each other source is from it, and the terms that it has more of than the language.

    Terms are runs of letters (A-Z, a-z and all characters beyond ASCII) with A-Z lower-cased,
    of which those count that at least ``min_docs`` documents of the language have. Null is the
    empty text, language or source. Returns ``lang, source, part, item, value, rank``. Part
    ``pair`` has each other source as ``item`` and the summed differences of all terms' shares as ``value``,
    part ``term`` the ``best`` terms whose share is above the language's. Larger values
    rank first, and equal ones by the item's bytes. A source without terms takes part with its smoothed shares.
    """
    checkpoint_root(docs.sparkSession)
    empty = F.lit("")
    docs = docs.select(F.coalesce(text, empty).alias("text"), F.coalesce(lang, empty).alias("lang"), F.coalesce(source, empty).alias("source"))
    docs = docs.withColumns({"lang_hash": F.xxhash64("lang"), "source_hash": F.xxhash64("lang", "source")})
    sources = docs.select("lang", "source", "source_hash").distinct().checkpoint()

    # dealt out by term once: its counts by source and its number of documents need no further shuffle
    counts = _counted(docs).repartition("term").groupBy("term", "source_hash").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = counts.withColumn("docs", F.sum("docs").over(Window.partitionBy("term"))).where(F.col("docs") >= min_docs)
    counts = counts.join(F.broadcast(sources) if sources.count() <= 100_000 else sources, "source_hash").select("lang", "source", "term", "n").checkpoint()

    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    # neighbours in this order occur about equally often, so a block of them has few different counts
    terms = terms.orderBy("lang", F.desc("lang_n")).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = sources.select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0).checkpoint()

    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    block = F.expr("id div 64").alias("block")
    levels = counts.join(terms, ["lang", "term"]).groupBy("lang", block, "source", "n").agg(F.bit_or(bit).alias("bits"))
    used = levels.groupBy("lang", "block", "source").agg(F.bit_or("bits").alias("used"))
    every = terms.groupBy("lang", block).agg(F.bit_or(bit).alias("every")).join(sizes.select("lang", "source"), "lang")
    absent = every.join(used, ["lang", "block", "source"], "left").selectExpr("lang", "block", "source", "0L as n", "every & ~coalesce(used, 0L) as bits").where("bits <> 0")
    levels = levels.unionByName(absent).join(sizes, ["lang", "source"]).select("lang", "block", "source", _share("n", "total", "terms").alias("share"), "bits").checkpoint()

    cells = levels.alias("a").join(levels.alias("b"), F.expr("a.lang = b.lang and a.block = b.block and a.source < b.source"))
    apart = cells.groupBy("a.lang", F.col("a.source").alias("low"), F.col("b.source").alias("high")).agg(F.expr("sum(bit_count(a.bits & b.bits) * abs(a.share - b.share))").alias("value"))
    apart = apart.selectExpr("lang", "explode(array(struct(low as source, high as item), struct(high as source, low as item))) as pair", "value").select("lang", "pair.*", "value")
    names = sizes.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").where("source <> item").join(apart, ["lang", "source", "item"], "left").fillna(0)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(order)})

    above = counts.join(terms, ["lang", "term"]).join(sizes, ["lang", "source"])
    above = above.withColumn("value", _share("n", "total", "terms") - _share("lang_n", "lang_total", "terms")).where("value > 0")
    # of equal values all stay until the terms are spelled out
    above = above.withColumn("place", F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))).where(F.col("place") <= best)
    above = above.select("lang", "source", "term", "value").checkpoint()
    items = _spelled(docs, hash_filter(above.select("term"), above.count())).dropDuplicates(["term"])
    above = above.join(items, "term").withColumns({"part": F.lit("term"), "rank": F.row_number().over(order)}).where(F.col("rank") <= best)
    return pairs.unionByName(above.drop("term")).select("lang", "source", "part", "item", "value", "rank")
