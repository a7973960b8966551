"""Collocations, source divergence and the language model against brute force. All texts are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from catalogscope.llm import phrases
from catalogscope.llm.divergence import source_divergence
from catalogscope.llm.language_model import score_texts
from catalogscope.llm.phrases import collocations, frequent_phrases

DOCS = "doc_id long, text string, lang string, source string, n long, rank string, share string, term string"
ODD = [None, "", " ", "\n.,;\n", "one", "É é ß 日本 \U0001f600", "a  b\t c", "The THE the", "-" * 300, "x" * 5000]


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Random prose in two languages, with set phrases, one hot source, repeated rows and odd texts."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choice("aeioustrnlmé") for _ in range(rnd.randint(1, 6))) for _ in range(60)]
    found = []
    for i in range(400):
        words = []
        for _ in range(rnd.randint(1, 60)):
            words += rnd.choice([[rnd.choice(vocabulary)], [rnd.choice(vocabulary[:5])], ["New", "york", "city"], ["as", "well", "as"]])
        text = "".join(w + rnd.choice([" ", " ", " ", "  ", ". ", ",\n"]) for w in words)
        source = "hot" if rnd.random() < 0.4 else rnd.choice(["s1", "s2", None, "é"])
        found.append((i, text, rnd.choice(["en", "en", "xx", None]), source))
    found += [(1000 + i, text, "en", "s1") for i, text in enumerate(ODD)]
    found += found[:3] + [(None, "new york", None, None), (None, None, "empty", "alone")]
    return [(*row, 1, "clash", "clash", "clash") for row in found]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def counted(rows):
    """All phrases of up to four words by language, and its number of words."""
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                found[lang or "und"].update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    return found, total


@pytest.mark.parametrize("share", [0.1, 0.0, 1.0])
def test_frequent_phrases_do_not_depend_on_the_sample(docs, counted, monkeypatch, share):
    monkeypatch.setattr(phrases, "SAMPLE_SHARE", share)
    found, total = counted
    expected = {(lang, words, n) for lang, c in found.items() for words, n in c.items() if n >= 12}
    expected |= {(lang, "", n) for lang, n in total.items() if n >= 12}
    result = [tuple(r) for r in frequent_phrases(docs, 12).select("lang", "words", "n").collect()]
    assert len(result) == len(set(result)) and set(result) == expected


def test_frequent_phrases_are_spelled_in_few_places(docs, monkeypatch):
    spelled, rows = phrases._spelled, []

    def watched(*args):
        result = spelled(*args)
        rows.append(result.count())
        return result

    monkeypatch.setattr(phrases, "_spelled", watched)
    found = frequent_phrases(docs.repartition(40).checkpoint(), 30).count()
    assert found > 100 and sum(rows) < 10 * found, (found, rows)


def test_collocations_equal_brute_force(docs, counted):
    found, total = counted
    expected = []
    for lang, c in found.items():
        frequent = {tuple(p.split(" ")): a for p, a in c.items() if " " in p and a >= 12}
        longer = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], a)
        ranked = []
        for p, a in frequent.items():
            if 100 * longer[p] < 80 * a:
                parts = [(c[" ".join(p[:k])], c[" ".join(p[k:])]) for k in range(1, len(p))]
                score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(parts))
                ranked.append((-score, -a, " ".join(p).encode(), *parts[k]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:20], 1):
            expected.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    result = [tuple(r) for r in collocations(docs, 12, best=20).collect()]
    assert len(expected) > 40 and sorted(result) == sorted(expected)


def test_divergence_equals_brute_force(docs, rows):
    in_docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        sources[lang].add(source)
        in_docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    expected = []
    for lang, names in sources.items():
        kept = [t for t, n in in_docs[lang].items() if n >= 20]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        share = {s: shares(counts[lang, s]) for s in names}
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            apart = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in names if o != s]
            above = [(whole[t] - share[s][t], t.encode()) for t in kept if counts[lang, s][t] and share[s][t] > whole[t]]
            for part, items in (("pair", sorted(apart)), ("term", sorted(above)[:7])):
                expected += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    result = [tuple(r) for r in source_divergence(docs, 20, best=7).collect()]
    assert len(expected) > 60 and sorted(result) == sorted(expected)


def test_language_model(docs, rows):
    learned = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))
    result = score_texts(docs, learned).collect()
    texts = [(i, [*re.findall(r"[^\x20\x09-\x0D]+", lowered(text)), None]) for i, text, *_ in rows]
    count = Counter(w for i, words in texts if i is None or i % 5 for w in words)
    tokens = sum(count.values())
    expected = [(-1 if i is None else i, len(w), sum(count[x] > 0 for x in w), tokens, sum(math.log10((count[x] + 1) / (tokens + len(count) + 1)) for x in w)) for i, w in texts]
    found = sorted((-1 if r.doc_id is None else r.doc_id, *r[1:5]) for r in result)
    assert [f[:4] for f in found] == [e[:4] for e in sorted(expected)]
    assert [f[4] for f in found] == pytest.approx([e[4] for e in sorted(expected)])
    held = [r for r in result if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < 1000]
    # held-out texts gain at least a tenth over single words
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in result)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert collocations(empty).count() == source_divergence(empty).count() == score_texts(empty, F.lit(True)).count() == 0
