"""Quality rules kept as a ledger: measure once, decide as often as wanted.

Every document gets its measurements and one integer with a bit for each rule
that it fails. A policy is a version name and a set of rules, so another policy,
or the question of what a rule costs, reads the ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogscope.llm.words import mix, slices, span_hashes, spans_of, text_bytes, word_mask

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

#: Each rule fails a document where its condition holds. The bit is the rule's place, so new rules go last.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
}
BASE_RULES = ("too_few_words", "repeated_words")


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document under one version of the filter."""

    version: str
    rules: tuple[str, ...]

    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", BASE_RULES)
STANDARD = Policy("standard", tuple(RULES))


def quality_ledger(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: ``key``, the ``MEASURES`` and ``failures``, the bits of the failed ``RULES``.

    Words are runs outside ASCII white space. ``word_chars`` counts their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the lines
    with a word, ``n_dup_lines`` those equal to an earlier line of the text, and
    ``n_repeat_words`` the words in three-word windows that occur more than once.
    A null or empty text measures 0 throughout. Repeated rows are each measured;
    other columns are left out.
    """
    schema = docs.select(key).schema
    for name in MEASURES:
        schema = schema.add(name, "long")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = _measures(*text_bytes(part.column(text)))
                yield pa.RecordBatch.from_arrays([part.column(key), *map(pa.array, found)], [key, *MEASURES])

    failures = F.lit(0)
    for bit, rule in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(F.expr(rule), 1 << bit).otherwise(0))
    return docs.select(key, text).mapInArrow(measure, schema).withColumn("failures", failures)


def _measures(data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    in_word = word_mask(data)
    begin, end = spans_of(in_word, starts)
    rows = np.searchsorted(begin, starts)
    n_words = np.diff(rows)
    hashes = span_hashes(data, begin, end)

    windows = hashes[:-2] * np.uint64(3) + mix(hashes[1:-1]) * np.uint64(5) + mix(hashes[2:] + np.uint64(1)) if len(hashes) > 2 else hashes[:0]
    row_of = np.repeat(np.arange(len(n_words)), n_words)
    inside = row_of[2:] == row_of[:-2]
    at = np.flatnonzero(inside)
    again = at[_repeated(windows[at], row_of[at])[0]]
    covered = np.zeros(len(hashes), dtype=bool)
    for step in range(3):
        covered[again + step] = True

    feeds = data == 0x0A
    line_begin, line_end = spans_of(~feeds, starts)
    words_before = np.append(0, np.cumsum(in_word))
    real = words_before[line_end] > words_before[line_begin]
    line_begin, line_end = line_begin[real], line_end[real]
    line_rows = np.searchsorted(line_begin, starts)
    line_row = np.repeat(np.arange(len(n_words)), np.diff(line_rows))
    later = _repeated(span_hashes(data, line_begin, line_end), line_row)[1]

    return [
        n_words,
        _sums(in_word & ((data & 0xC0) != 0x80), starts),
        _sums(_SYMBOL[data], starts),
        np.bincount(line_row[later], minlength=len(n_words)),
        _sums(covered, rows),
        np.diff(line_rows),
    ]


def _sums(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags))
    return total[starts[1:]] - total[starts[:-1]]


def _repeated(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose hash occurs more than once in its row, and those of them after the first."""
    keys = mix(hashes ^ mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = order[1:][same]
    return np.union1d(later, order[:-1][same]), later


def rejected(policy: Policy, failures: str = "failures") -> Column:
    """Whether the policy rejects a document of the ledger."""
    return F.col(failures).bitwiseAND(policy.mask()) != 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents failing it, and those that only it rejects, which dropping the rule would keep."""
    by_mask = ledger.groupBy(F.col("failures").bitwiseAND(policy.mask()).alias("mask")).count()
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(Policy("", (rule,)).mask()).alias("bit")) for rule in policy.rules))
    return (
        by_mask.select("mask", "count", F.explode(rules).alias("r"))
        .groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("mask").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this_rule"),
        )
    )
