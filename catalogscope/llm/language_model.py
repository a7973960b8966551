"""A word bigram model of a corpus by deleted interpolation, and how likely it finds each text.

The probability of a word after another mixes the maximum-likelihood estimates of the pair,
of the word alone and of any word at all. The weights depend on how often the model has seen
the word before, in buckets of doubling frequency. Expectation-maximisation learns them
on documents whose own counts are deleted from the model while they are looked at.

The counts grow with the corpus and are never in one place. Documents are dealt into blocks,
and each block asks for the counts of its own words and pairs, once for each. The questions are dealt out
by hash, summed over all blocks, and answered to each block in the order in which it asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogscope.llm.words import lower_ascii, mix, span_hashes, spans_of, text_bytes, word_mask
from catalogscope.session import fresh_shared_dir

#: Characters of text in a block, on average.
BLOCK_CHARS = 8 << 20
#: One in so many blocks teaches the weights. Blocks are random documents.
TEACHING = 8
#: Steps of an octave in which the estimates are told apart while the weights are learned, and how often these are improved.
STEPS, ITERATIONS = 4, 60
#: Buckets of context frequency: never seen, once, 2 to 3, 4 to 7 and so on.
BUCKETS = 48
# steps in either direction that are told apart, and how many values there are with the one for impossible
LEVELS = 250
SPAN = 2 * LEVELS + 2

# what stands before the first word and after the last one
_START, _END = mix(np.array([1, 2], dtype=np.uint64))


@dataclass
class LanguageModel:
    """Number of tokens and of different ones, and the weights of pair, word and any word for each bucket."""

    tokens: int
    distinct: int
    weights: np.ndarray


def held_out(key: str) -> Column:
    """Whether the model must not learn from a document: a fixed seventh by the CRC-32 of its key."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))


class _Tokens:
    """The tokens of a block, and which of the block's distinct words and pairs each is. Words have even hashes, pairs and the start of a text odd ones."""

    def __init__(self, column: pa.ChunkedArray) -> None:
        data, starts = text_bytes(column)
        data = lower_ascii(data)
        begin, end = spans_of(word_mask(data), starts)
        first = np.searchsorted(begin, starts)
        self.n = np.diff(first) + 1
        self.row = np.repeat(np.arange(len(self.n)), self.n)
        last = np.cumsum(self.n) - 1
        self.first = last - self.n + 1
        word = np.full(len(self.row), _END)
        inside = np.ones(len(word), dtype=bool)
        inside[last] = False
        word[inside] = span_hashes(data, begin, end)
        odd = np.uint64(1)
        pair = mix(self.before(word, _START) * np.uint64(3) + word)
        self.distinct, place = np.unique(np.concatenate([[_START | odd], word & ~odd, pair | odd]), return_inverse=True)
        self.start, self.word, self.pair = place[0], place[1 : len(word) + 1], place[len(word) + 1 :]

    def before(self, values: np.ndarray, start: int) -> np.ndarray:
        """For each token the value of the one before it, or ``start``."""
        shifted = np.roll(values, 1)
        shifted[self.first] = start
        return shifted


def _packed(values: np.ndarray) -> bytes:
    """Rising 64-bit values as the bytes of their steps, equal places together, which compresses well."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def _questions(docs: DataFrame, parts: int) -> DataFrame:
    """Per block and range of hashes, the hashes that the block needs and how often its training documents have each."""
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)

    def ask(table: pa.Table) -> pa.Table:
        tokens = _Tokens(table["text"])
        asked = tokens.distinct
        learned = table["learned"].to_numpy()
        n = sum(np.bincount(places[learned[tokens.row]], minlength=len(asked)) for places in (tokens.word, tokens.pair))
        n[tokens.start] = learned.sum()
        cuts = [0, *np.searchsorted(asked, bounds).tolist(), len(asked)]
        block = table["block"][0].as_py()
        rows = [(part, block, _packed(asked[a:b]), n[a:b].astype(np.uint32).tobytes()) for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
        return pa.table(list(map(list, zip(*rows, strict=True))), schema=schema)

    schema = pa.schema({"part": pa.int64(), "block": pa.int64(), "hashes": pa.binary(), "counts": pa.binary()})
    return docs.groupBy("block").applyInArrow(ask, "part long, block long, hashes binary, counts binary")


def _answers(questions: DataFrame) -> DataFrame:
    """The counts in all training documents, for each block in the order of its questions, and each part's number of tokens and of different ones."""

    def answer(table: pa.Table) -> pa.Table:
        hashes = [_unpacked(h.as_py()) for h in table["hashes"]]
        counts = np.concatenate([np.frombuffer(c.as_py(), dtype=np.uint32) for c in table["counts"]])
        distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(place, counts, len(distinct)).astype(np.int64)
        words = totals[(distinct & np.uint64(1) == 0) & (totals > 0)]
        cuts = np.cumsum([len(h) for h in hashes])[:-1]
        answers = [t.tobytes() for t in np.split(totals[place], cuts)]
        n = len(answers)
        only_first = [1] + [0] * (n - 1)
        return pa.table({"part": table["part"], "block": table["block"], "counts": pa.array(answers, pa.binary()), "tokens": [int(words.sum()) * f for f in only_first], "distinct": [len(words) * f for f in only_first]})

    return questions.groupBy("part").applyInArrow(answer, "part long, block long, counts binary, tokens long, distinct long")


def _counts(tokens: _Tokens, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often the model has seen each token's pair, word and context."""
    counts = np.frombuffer(b"".join(c.as_py() for c in answers.sort_by("part")["counts"]), dtype=np.int64)
    word = counts[tokens.word]
    return counts[tokens.pair], word, tokens.before(word, counts[tokens.start])


def _own_counts(tokens: _Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each token's own document has its pair, word and context."""
    own = []
    for places in (tokens.pair, tokens.word):
        _, place, n = np.unique(tokens.row * len(tokens.distinct) + places, return_inverse=True, return_counts=True)
        own.append(n[place])
    return own[0], own[1], tokens.before(own[1], 1)


def _estimates(pair: np.ndarray, word: np.ndarray, context: np.ndarray, tokens: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """The context's bucket, and the estimates from the pair, the word and no knowledge."""
    bucket = np.minimum(np.frexp(context.astype(np.float64))[1], BUCKETS - 1)
    return bucket, np.stack([pair / np.maximum(context, 1), word / max(tokens, 1), np.full(len(bucket), 1 / (distinct + 1))])


def _weights(bucket: np.ndarray, steps: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights for each bucket by expectation-maximisation over ``n`` tokens in cells.

    ``steps`` says how much likelier than any word the pair and the word are, or 0 if they are impossible.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    ratios = np.append(np.where(steps > 0, 2.0 ** ((steps - 1 - LEVELS) / STEPS), 0), np.ones((1, len(n))), axis=0).T
    for _ in range(ITERATIONS):
        shares = weights[bucket] * ratios
        shares *= (n / shares.sum(axis=1))[:, None]
        # one imagined token for each part keeps every weight above zero
        sums = np.stack([np.bincount(bucket, shares[:, i], BUCKETS) for i in range(3)], axis=1) + 1
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _fit(docs: DataFrame, answers: DataFrame) -> LanguageModel:
    tokens, distinct = (int(x or 0) for x in answers.agg(F.sum("tokens"), F.sum("distinct")).first())

    def measure(texts: pa.Table, answers: pa.Table) -> pa.Table:
        found = _Tokens(texts["text"])
        learned = texts["learned"].to_numpy()[found.row]
        counts = [(n - own)[learned] for n, own in zip(_counts(found, answers), _own_counts(found), strict=True)]
        bucket, parts = _estimates(*counts, tokens, distinct)
        with np.errstate(divide="ignore"):
            steps = np.round(np.log2(parts[:2] / parts[2]) * STEPS)
        steps = np.where(np.isfinite(steps), np.clip(steps, -LEVELS, LEVELS) + LEVELS, -1).astype(np.int64) + 1
        cells, n = np.unique((bucket * SPAN + steps[0]) * SPAN + steps[1], return_counts=True)
        return pa.table({"cell": cells, "n": n})

    # the number of cells is bounded by BUCKETS * SPAN * SPAN, and few are in use
    teaching = f"block % {TEACHING} = 0"
    sides = docs.where(teaching).groupBy("block"), answers.where(teaching).groupBy("block")
    cells = sides[0].cogroup(sides[1]).applyInArrow(measure, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cell = cells["cell"].to_numpy(dtype=np.int64)
    return LanguageModel(tokens, distinct, _weights(cell // SPAN**2, np.stack([cell // SPAN % SPAN, cell % SPAN]), cells["n"].to_numpy(dtype=np.float64)))


def score_texts(docs: DataFrame, learned: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows where ``learned`` holds. Tokens are the words outside ASCII white space
    with A-Z lower-cased, and one for the end of the text; a null text is empty. ``n_known`` tokens occur in
    the ``train_tokens`` tokens that the model has seen. ``score`` is the text's log10 probability, and
    ``base_score`` that of add-one estimates of single words. Repeated rows count, and get a row, each time; rows that
    are equal in key and text are held in memory together. A word's hash stands for it.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select(F.col(key).alias("doc"), F.coalesce(text, F.lit("")).alias("text"), learned.alias("learned"))
    blocks = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    # few blocks: enough to teach the weights from one of them
    blocks = max(blocks, TEACHING)
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc", "text"), F.lit(blocks)))
    folder = fresh_shared_dir(spark, "language-model")
    _answers(_questions(docs, blocks)).write.parquet(folder)
    answers = spark.read.parquet(folder)
    model = _fit(docs, answers)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = _Tokens(texts["text"])
        pair, word, context = _counts(tokens, answers)
        bucket, parts = _estimates(pair, word, context, model.tokens, model.distinct)
        base = np.log10((word + 1) / (model.tokens + model.distinct + 1))
        mixed = np.log10((model.weights[bucket].T * parts).sum(axis=0))
        rows = len(tokens.n)
        sums = [np.bincount(tokens.row, values, rows) for values in (word > 0, base, mixed)]
        return pa.table([texts["doc"], pa.array(tokens.n, pa.int64()), pa.array(sums[0].astype(np.int64)), pa.array(np.full(rows, model.tokens)), *map(pa.array, sums[1:])], schema.fieldNames())

    schema = docs.select(F.col("doc").alias(key)).schema
    for name in ("n_tokens", "n_known", "train_tokens"):
        schema = schema.add(name, "long")
    schema = schema.add("base_score", "double").add("score", "double")
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
