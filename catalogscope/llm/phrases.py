"""Frequent phrases of a corpus and the words in them that belong together, after Toivonen.

A phrase can only be frequent if its parts are. A sample of the documents proposes
frequent phrases; a pass over all documents then counts each phrase whose parts were
proposed: the proposals and their negative border. If one outside the proposals turns out
to be frequent, longer phrases may have been missed. The border is then expanded until it is
closed, by all phrases of which no part is known to be rare, and a second pass counts them. The
sample decides how many passes it takes, never what is found. Phrases are counted by their 64-bit hashes and
spelled out at the end, when only frequent ones are left: from the sample, and from all documents those that it lacks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogscope.llm.hash_filter import hash_filter, may_contain
from catalogscope.llm.words import lower_ascii, mix, shingles, slices, span_hashes, spans_of, text_bytes
from catalogscope.session import checkpoint_root

#: Share of the documents that propose phrases, and how often a phrase must occur in them.
SAMPLE_SHARE, SAMPLE_SUPPORT = 0.1, 2
#: Bytes of text whose phrases are counted together before they are shuffled.
SLICE = 4 << 20

# What a byte is: 0 a part of a word, 1 a blank (space, tab), 2 the end of a piece (. , ; : ! ? and line breaks).
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = 2


class _Phrases:
    """The phrases of a few documents as hashes: ``at(k)`` has one for each run of ``k`` words that starts at a word."""

    def __init__(self, part: pa.RecordBatch) -> None:
        data, starts = text_bytes(part.column("text"))
        data = lower_ascii(data)
        kind = _KIND[data]
        # one space between words, so that a phrase is one run of bytes
        kept = np.append(True, (kind[1:] != 1) | (kind[:-1] != 1))[: len(data)]
        starts = starts - np.searchsorted(np.flatnonzero(~kept), starts)
        kind = kind[kept]
        self.data = np.where(kind == 1, np.uint8(0x20), data[kept])
        self.begin, self.end = spans_of(kind == 0, starts)
        self.words = span_hashes(self.data, self.begin, self.end)
        self.row = np.searchsorted(starts, self.begin, side="right") - 1
        self.piece = np.searchsorted(np.flatnonzero(kind == 2), self.begin) + self.row
        self.lang = part.column("lang_hash").to_numpy().view(np.uint64)

    def at(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes, and whether the words of each lie in one piece. The phrase without words stands for its language."""
        row = self.row[: max(0, len(self.row) - k + 1)] if k else self.row
        whole = self.piece[: len(row)] == self.piece[k - 1 : k - 1 + len(row)] if k else np.ones(len(row), dtype=bool)
        return mix(self.lang[row] ^ (shingles(self.words, k) if k else np.uint64(0))), whole

    def spelled(self, at: np.ndarray, k: int) -> pa.StringArray:
        """The words of the phrases of ``k`` words that start at the given words."""
        begin, end = (self.begin[at], self.end[at + k - 1]) if k else (np.zeros(len(at), dtype=np.int64),) * 2
        edges = np.append(0, np.cumsum(end - begin))
        text = self.data[np.repeat(begin - edges[:-1], end - begin) + np.arange(edges[-1])]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(text))


def _texts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    named = F.coalesce(F.col(lang), F.lit("und"))
    return docs.select(F.col(text).alias("text"), named.alias("lang"), F.xxhash64(named).alias("lang_hash"))


def _both(parts: np.ndarray) -> np.ndarray:
    """Whether the phrases without their last and without their first word are both in a set, given which shorter ones are."""
    return parts[:-1] & parts[1:]


def _counted(docs: DataFrame, longest: int, proposed: Broadcast | None = None, frequent: Broadcast | None = None) -> DataFrame:
    """How often phrases occur, as ``phrase, n``.

    Without ``proposed`` all phrases count, else single words and the phrases with both parts proposed. With ``frequent``,
    what was found to be so among these, all others count of which no part was found to be rare.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                phrases = _Phrases(part)
                for k in range(longest + 1):
                    hashes, wanted = phrases.at(k)
                    counted = wanted if k < 2 or proposed is None else wanted & _both(in_proposed)
                    if frequent is not None:
                        new = wanted & ~counted if k < 2 else wanted & ~counted & _both(possible)
                        possible = new | counted & may_contain(frequent.value, hashes)
                    distinct, n = np.unique(hashes[counted if frequent is None else new], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], ["phrase", "n"])
                    if proposed is not None and 0 < k < longest:
                        in_proposed = may_contain(proposed.value, hashes)

    return docs.select("text", "lang_hash").mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))


def _spelled(docs: DataFrame, longest: int, wanted: np.ndarray) -> DataFrame:
    """Language and words of the phrases that may be wanted: ``phrase, lang, words``, repeated."""
    sets = docs.sparkSession.sparkContext.broadcast(wanted)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                phrases = _Phrases(part)
                for k in range(longest + 1):
                    hashes, whole = phrases.at(k)
                    at = np.flatnonzero(whole & may_contain(sets.value, hashes))
                    distinct, first = np.unique(hashes[at], return_index=True)
                    at = at[first]
                    yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), part.column("lang").take(pa.array(phrases.row[at])), phrases.spelled(at, k)], ["phrase", "lang", "words"])

    return docs.select("text", "lang", "lang_hash").mapInArrow(spell, "phrase long, lang string, words string")


def _named(found: DataFrame, docs: DataFrame, longest: int, room: int) -> DataFrame:
    """``phrase, lang, words, n`` of the found phrases that these documents have. ``room`` is how many the filter has room for."""
    spelled = _spelled(docs, longest, hash_filter(found.select("phrase"), room))
    return found.join(spelled, "phrase").groupBy("phrase").agg(F.first("lang").alias("lang"), F.first("words").alias("words"), F.first("n").alias("n"))


def frequent_phrases(docs: DataFrame, support: int = 30, longest: int = 4, text: str = "text", lang: str = "lang") -> DataFrame:
    """Every phrase of up to ``longest`` words that a language has at least ``support`` times: ``lang, words, n``.

    A-Z are lower-cased. Words are runs without a blank, and a phrase ends at a punctuation
    mark or a line break. Overlapping occurrences all count, and repeated rows count each time.
    Null texts are empty, and a null language is ``und``. The phrase without words
    has the number of all words, if there are enough.
    """
    checkpoint_root(docs.sparkSession)
    docs = _texts(docs, text, lang)
    context = docs.sparkSession.sparkContext
    proposals = _counted(docs.sample(SAMPLE_SHARE, seed=1), longest - 1).where(f"n >= {SAMPLE_SUPPORT}").select("phrase").checkpoint()
    expected = proposals.count()
    proposed = context.broadcast(hash_filter(proposals, expected))
    found = _counted(docs, longest, proposed).where(f"n >= {support}").checkpoint()
    frequent = context.broadcast(hash_filter(found.select("phrase"), expected))
    if (frequent.value & ~proposed.value).any():
        found = found.unionAll(_counted(docs, longest, proposed, frequent).where(f"n >= {support}").checkpoint())
    for sets in (proposed, frequent):
        sets.destroy()
    many = found.count()
    # the sample has nearly all frequent phrases, each in far fewer places than all documents
    named = _named(found, docs.sample(SAMPLE_SHARE, seed=1), longest, many).checkpoint()
    rest = found.join(named, "phrase", "left_anti").checkpoint()
    if not rest.isEmpty():
        named = named.unionAll(_named(rest, docs, longest, many))
    return named.drop("phrase")


def collocations(docs: DataFrame, support: int = 30, longest: int = 4, covered: int = 80, best: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The phrases of each language whose words most belong together: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two or more words with frequency ``a`` is cut in two parts with the frequencies
    ``l`` and ``r`` where ``a / (l + r)`` is least; ``score`` is this value in units of
    1/2,000,000, rounded down, and ``n`` the number of words in the language. Of equal cuts the first counts. A phrase is left out
    if a longer one contains it and has at least ``covered`` percent of its frequency.
    Equal scores rank by ``a``, then by the phrase's bytes. See :func:`frequent_phrases` for what a phrase is.
    """
    table = frequent_phrases(docs, support, longest, text, lang).withColumn("parts", F.when(F.col("words") == "", F.array()).otherwise(F.split("words", " "))).checkpoint()
    phrases = table.where("size(parts) > 1").withColumnRenamed("n", "a")
    joined = "array_join(slice(parts, {}, {}), ' ')"
    cuts = phrases.select("lang", "words", "a", "parts", F.explode(F.expr("sequence(1, size(parts) - 1)")).alias("k"))
    cuts = cuts.selectExpr("lang", "words", "a", "k", joined.format("1", "k") + " as head", joined.format("k + 1", "size(parts)") + " as tail")
    counts = table.select("lang", "words", "n")
    cuts = cuts.join(counts.toDF("lang", "head", "l"), ["lang", "head"]).join(counts.toDF("lang", "tail", "r"), ["lang", "tail"])
    score = F.expr("(2000000 * cast(a as decimal(30, 0))) div (cast(l as decimal(30, 0)) + r)").alias("score")
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = phrases.where("size(parts) > 2").select("lang", "a", "parts", F.explode(F.expr("sequence(2, size(parts) - 1)")).alias("k"))
    inner = inner.select("lang", "a", "parts", "k", F.explode(F.expr("sequence(1, size(parts) - k + 1)")).alias("i"))
    inner = inner.selectExpr("lang", "a", joined.format("i", "k") + " as words").groupBy("lang", "words").agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "words"], "left").where(f"longer is null or 100 * cast(longer as decimal(30, 0)) < {covered} * cast(a as decimal(30, 0))")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "words")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    total = counts.where("words = ''").select("lang", "n")
    return ranked.join(total, "lang").selectExpr("lang", "cast(rank as long) as rank", "words as phrase", "a", "cut.l", "cut.r", "n", "cut.score")
