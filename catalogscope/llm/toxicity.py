"""Toxicity of documents, judged by the labelled examples that are nearest to them.

Texts are TF-IDF vectors over words and word beginnings, so that an inflected form
is known by its stem. The labels choose the vocabulary, and document frequencies come
from the whole corpus. The nearest examples by cosine are found exactly: the index keeps
each term's largest weight in every block of examples, and skips the blocks whose
bound can't reach the best so far. Votes weigh by nearness, and votes of the
examples on each other calibrate the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType

from catalogscope.llm.words import blocks, lower_ascii, slices, spans_of, text_bytes
from catalogscope.session import checkpoint_root

#: Labelled documents in the index at most; of more, those with the smallest hash of their key are taken.
EXAMPLES = 20_000
#: Terms in the vocabulary at most, the most telling first.
TERMS = 4096
NEIGHBOURS = 15
#: Examples in a block of the index.
BLOCK = 64
THRESHOLD = 0.3
#: Bytes of a word that make a term, besides the whole word.
BEGINNINGS = (4, 5, 6)
#: A term must tell the labels apart at this value of chi-squared; among millions of terms, far smaller ones arise by chance.
TELLING = 40

_LETTER = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def held_out(key: str) -> Column:
    """Whether a document's label is kept for measuring: a fixed quarter by the CRC-32 of the key."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def _terms(data: np.ndarray, starts: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of all terms of the texts, or of those in ``wanted`` (sorted), then as places in it."""
    data = lower_ascii(data)
    begin, end = spans_of(_LETTER[data], starts)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(np.searchsorted(begin, starts)))
    maybe = None
    if wanted is not None:
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[wanted >> np.uint64(48)] = True
    rows, terms = [], []
    for part, low, substrings in blocks(data, begin, end):
        b, e, owner = begin[part] - low, end[part] - low, row[part]
        for size in (*BEGINNINGS, None):
            at = slice(None) if size is None else np.flatnonzero(e - b > size)
            found = substrings.hashes(b[at], e[at] if size is None else b[at] + size)
            who = owner[at]
            if wanted is not None:
                hit = np.flatnonzero(maybe[found >> np.uint64(48)])
                place = np.minimum(np.searchsorted(wanted, found[hit]), len(wanted) - 1)
                real = wanted[place] == found[hit]
                who, found = who[hit[real]], place[real].astype(np.uint64)
            rows.append(who)
            terms.append(found)
    row, term = (np.concatenate(x) if x else np.zeros(0, dtype=np.uint64) for x in (rows, terms))
    order = np.lexsort((term, row))
    row, term = row[order].astype(np.int64), term[order]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1]))) if len(row) else np.zeros(0, dtype=np.int64)
    return row[first], term[first], np.diff(np.append(first, len(row)))


def _vocabulary(examples: DataFrame, text: str) -> np.ndarray:
    """Hashes of the terms that the labels' chi-squared test finds most telling, sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                row, term, _ = _terms(*text_bytes(part.column(text)))
                toxic = part.column("label").to_numpy(zero_copy_only=False)[row] == 1
                found, back = np.unique(term, return_inverse=True)
                both = [np.bincount(back, weights=w, minlength=len(found)).astype(np.int64) for w in (toxic, ~toxic)]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *map(pa.array, both)], ["term", "bad", "good"])

    seen = examples.mapInArrow(count, "term long, bad long, good long").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    total = examples.agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")).first()
    bad, good = float(total["bad"] or 0), float(total["good"] or 0)
    if not bad or not good:
        return np.zeros(0, dtype=np.uint64)
    n = bad + good
    with_term = F.col("bad") + F.col("good")
    chi = n * F.pow(F.col("bad") * (good - F.col("good")) - F.col("good") * (bad - F.col("bad")), 2) / (with_term * (n - with_term) * bad * good)
    best = seen.where(with_term < n).withColumn("chi", chi).where((F.col("chi") >= TELLING) & (F.col("bad") * good > F.col("good") * bad)).orderBy(F.desc("chi"), "term").limit(TERMS).select("term").toArrow()
    return np.sort(best["term"].to_numpy().astype(np.int64).view(np.uint64))


def _vectors(docs: DataFrame, vocabulary: np.ndarray, text: str, key: str) -> DataFrame:
    """Per row ``doc``, its vocabulary ``terms`` in order and their ``counts``."""
    schema = docs.select(F.col(key).alias("doc")).schema.add("terms", ArrayType(IntegerType())).add("counts", ArrayType(IntegerType()))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                row, term, count = _terms(*text_bytes(part.column(text)), shared.value) if len(shared.value) else (np.zeros(0, dtype=np.int64),) * 3
                offsets = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(key), *(pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (term, count))], schema.names)

    return docs.select(key, text).mapInArrow(extract, schema)


@dataclass
class NearestExamples:
    """A block-max inverted index over the examples' unit vectors. Examples with equal vectors share an entry, so any number of them costs the same."""

    idf: np.ndarray
    keys: np.ndarray
    labels: np.ndarray
    number: np.ndarray  # examples of each entry
    toxic: np.ndarray  # toxic ones among them
    shown: np.ndarray  # the first examples of each entry and label, one entry after another
    shown_at: np.ndarray  # for each entry where its own start, with the end last
    members: np.ndarray  # postings by term and entry: the entry's place in its block, and its weight
    weights: np.ndarray
    cuts: np.ndarray  # for each term and block where its postings start, with the end last
    tops: np.ndarray  # for each term and block the largest weight
    prior: float  # share of toxic examples among those without a term
    votes: np.ndarray  # calibration: votes and the scores they stand for
    scores: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, labels: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], idf: np.ndarray) -> NearestExamples:
        vectors = [unit(c, idf[t]) for t, c in zip(terms, counts, strict=True)]
        silent = np.array([not len(t) for t in terms], dtype=bool)
        prior = float((labels[silent].sum() + 0.5 * labels.mean()) / (silent.sum() + 0.5)) if len(labels) else 0.0
        # examples with the same main term lie together, which keeps the blocks' bounds close
        order = sorted(np.flatnonzero(~silent).tolist(), key=lambda i: (terms[i][np.argmax(vectors[i])], -vectors[i].max(), keys[i]))
        keys, labels = keys[order], labels[order]
        entries: dict[tuple[bytes, bytes], int] = {}
        entry = np.array([entries.setdefault((terms[i].tobytes(), vectors[i].tobytes()), len(entries)) for i in order], dtype=np.int64)
        heads = [order[i] for i in np.unique(entry, return_index=True)[1]]
        kinds, kind, kind_size = np.unique(2 * entry + labels, return_inverse=True, return_counts=True)
        shown = np.argsort(kind, kind="stable")
        shown = shown[np.arange(len(order)) - np.repeat(np.cumsum(kind_size) - kind_size, kind_size) < NEIGHBOURS]

        blocks = -(-len(heads) // BLOCK)
        place = np.repeat(np.arange(len(heads)), [len(terms[i]) for i in heads])
        term = np.concatenate([terms[i] for i in heads]) if heads else np.zeros(0, dtype=np.int64)
        weight = np.concatenate([vectors[i] for i in heads]) if heads else np.zeros(0)
        by_term = np.lexsort((place, term))
        place, term, weight = place[by_term], term[by_term], weight[by_term]
        cell = term * (blocks + 1) + place // BLOCK
        cuts = np.searchsorted(cell, np.arange(len(idf) * (blocks + 1))).reshape(len(idf), blocks + 1)
        tops = np.zeros((len(idf), blocks))
        np.maximum.at(tops, (term, place // BLOCK), weight)
        index = cls(
            idf=idf,
            keys=keys,
            labels=labels,
            number=np.bincount(entry, minlength=len(heads)),
            toxic=np.bincount(entry, labels, minlength=len(heads)),
            shown=shown,
            shown_at=np.searchsorted(entry[shown], np.arange(len(heads) + 1)),
            members=place % BLOCK,
            weights=weight,
            cuts=cuts,
            tops=tops * (1 + 1e-12),
            prior=prior,
            votes=np.array([0.0, 1.0]),
            scores=np.array([0.0, 1.0]),
        )
        if heads:
            # examples with equal vectors and labels see the same others
            votes = []
            for own, label in zip((kinds // 2).tolist(), (kinds % 2).tolist(), strict=True):
                best, cosine = index.nearest(terms[heads[own]], vectors[heads[own]], skip=own)
                votes.append(index.vote(best, cosine, skip=own, label=label))
            index.votes, index.scores = calibrate(np.array(votes)[kind], labels)
        return index

    def nearest(self, terms: np.ndarray, vector: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The entries of the nearest examples and their cosines, nearest first. All that are as near as the last one that counts take part.

        One example of the entry ``skip`` is left out.
        """
        bounds = vector @ self.tops[terms]
        best, cosine, least = np.zeros(0, dtype=np.int64), np.zeros(0), 0.0
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= least:
                break
            first = self.cuts[terms, block]
            count = self.cuts[terms, block + 1] - first
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            sums = np.bincount(self.members[at], weights=self.weights[at] * np.repeat(vector, count), minlength=BLOCK)
            if skip >= 0 and skip // BLOCK == block and self.number[skip] == 1:
                sums[skip % BLOCK] = 0
            found = np.flatnonzero(sums)
            best, cosine = np.append(best, found + block * BLOCK), np.append(cosine, sums[found])
            order = np.lexsort((best, -cosine))
            best, cosine = best[order], cosine[order]
            reached = np.cumsum(self.number[best] - (best == skip))
            if len(best) and reached[-1] >= NEIGHBOURS:
                least = cosine[np.searchsorted(reached, NEIGHBOURS)]
                best, cosine = best[cosine >= least], cosine[cosine >= least]
        return best, cosine

    def vote(self, best: np.ndarray, cosine: np.ndarray, skip: int = -1, label: int = 0) -> float:
        """Share of toxic neighbours, each weighing the less the farther it is; a neighbour as rare as none leaves the prior.

        One example of the entry ``skip``, with this label, has no vote.
        """
        weight = 1 / (1.05 - np.minimum(cosine, 1))
        own = best == skip
        return float((weight @ (self.toxic[best] - label * own) + 0.1 * self.prior) / (weight @ (self.number[best] - own) + 0.1))

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray, float]:
        """Score, keys of the nearest examples, and the cosine of the first."""
        if not len(terms):
            return self.prior, self.keys[:0], 0.0
        best, cosine = self.nearest(terms, unit(counts, self.idf[terms]))
        size = self.shown_at[best + 1] - self.shown_at[best]
        examples = self.shown[np.repeat(self.shown_at[best] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        examples = examples[np.lexsort((examples, self.labels[examples], -np.repeat(cosine, size)))[:NEIGHBOURS]]
        return float(np.interp(self.vote(best, cosine), self.votes, self.scores)), self.keys[examples], float(cosine[0]) if len(cosine) else 0.0


def unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = (1 + np.log(np.maximum(counts, 1))) * idf
    return vector / np.sqrt(vector @ vector) if len(vector) else vector


def calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function of the votes that fits the labels best (pool adjacent violators)."""
    distinct, place, number = np.unique(votes, return_inverse=True, return_counts=True)
    pools: list[list[float]] = []
    for vote, label, n in zip(distinct.tolist(), np.bincount(place, labels).tolist(), number.tolist(), strict=True):
        pools.append([vote, vote, label, n])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, high, total, n = pools.pop()
            pools[-1] = [pools[-1][0], high, pools[-1][2] + total, pools[-1][3] + n]
    ends = np.array([[low, high] for low, high, _, _ in pools]).ravel()
    return ends, np.repeat([total / n for _, _, total, n in pools], 2)


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> DataFrame:
    """Per row: ``key, held_out, score, predicted, nearest, similarity``.

    ``score`` lies between 0 and 1; ``predicted`` is 1 from ``THRESHOLD`` on.
    ``nearest`` lists the keys of up to ``NEIGHBOURS`` examples that decided, and ``similarity`` is
    the first one's cosine. Of equally near examples all vote, so no score depends on keys. Labels of held-out documents are never read, nor are null labels.
    A null or empty text, or one without a telling term, scores as the examples
    without such a term do, and without any labels every score is 0. Each repeated
    row gets its own, equal, result.
    """
    checkpoint_root(docs.sparkSession)
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(key) & F.col(key).isNotNull())
    known = known.groupBy(F.col(key).alias("doc")).agg(F.max(label).cast("int").alias("label"))
    # the index has a row limit of its own, so these rows may be broadcast
    known = F.broadcast(known.orderBy(F.xxhash64("doc"), "doc").limit(EXAMPLES))
    examples = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).join(known, "doc").select("text", "label").checkpoint()
    vectors = _vectors(docs, _vocabulary(examples, "text"), text, key).checkpoint()

    frequency = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    in_docs = np.zeros(max(TERMS, 1))
    in_docs[frequency["term"].to_numpy()] = frequency["count"].to_numpy()
    idf = np.log((1 + vectors.count()) / (1 + in_docs)) + 1
    rows = vectors.join(known, "doc").dropDuplicates(["doc"]).orderBy("doc").toArrow()
    lists = ([np.array(x, dtype=np.int64) for x in rows[c].to_pylist()] for c in ("terms", "counts"))
    index = NearestExamples.build(rows["doc"].to_numpy(), rows["label"].to_numpy().astype(np.int64), *lists, idf)
    shared = docs.sparkSession.sparkContext.broadcast(index)
    schema = vectors.select(F.col("doc").alias(key)).schema.add("score", DoubleType()).add("nearest", ArrayType(LongType())).add("similarity", DoubleType())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, known = shared.value, {}
        for batch in batches:
            out = []
            for terms, counts in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                vector = (*terms, *counts)
                if vector not in known:
                    known[vector] = index.score(np.array(terms, dtype=np.int64), np.array(counts, dtype=np.int64))
                out.append(known[vector])
            known.clear()
            score, nearest, cosine = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(score, pa.float64()), pa.array([n.tolist() for n in nearest], pa.list_(pa.int64())), pa.array(cosine, pa.float64())], schema.names)

    judged = vectors.mapInArrow(judge, schema)
    return judged.select(key, held_out(key).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "nearest", "similarity")
