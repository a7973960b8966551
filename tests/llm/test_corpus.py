"""The corpus operators against brute force, the tokenizer's library and hand-made rows. All texts are made up."""

import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from catalogscope.llm import components
from catalogscope.llm.components import connected_components
from catalogscope.llm.contamination import find_contamination
from catalogscope.llm.html_text import extract_text, render
from catalogscope.llm.licences import known_licences, scan_licences
from catalogscope.llm.lines import deduplicate_lines
from catalogscope.llm.near_duplicates import near_duplicates
from catalogscope.llm.pieces import decode_pieces, encode_pieces
from catalogscope.llm.quality import BASE, STANDARD, ablation, quality_ledger
from catalogscope.llm.token_counts import count_tokens
from catalogscope.llm.toxicity import NearestExamples, held_out, score_toxicity
from catalogscope.llm.transcripts import fit_roles, format_transcripts
from catalogscope.llm.words import slices, text_bytes, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string"
ODD = [None, "", " ", "\n\n", "one", "é ß 日本 \U0001f600", "a  b\t c", " " * 40 + "x", "-" * 300, "▁ under"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_texts(n, seed=3):
    """Random prose with near copies."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choice("aeioustrnlm") for _ in range(rnd.randint(2, 8))) for _ in range(400)]
    texts = []
    for _ in range(n):
        if texts and rnd.random() < 0.4:
            words = rnd.choice(texts).split(" ")
            for _ in range(rnd.randint(0, 6)):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
        else:
            words = [rnd.choice(vocabulary) for _ in range(rnd.randint(3, 160))]
        texts.append(" ".join(words))
    return texts


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS).repartition(3)


def shingles(text, width):
    words = WORD.findall(text.lower() if text else "")
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def test_pieces_equal_the_library_and_decode_to_the_text(spark, model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [*ODD, *made_texts(60), "ab " * 6000]
    docs = decode_pieces(encode_pieces(frame(spark, texts), model), model)
    for row in docs.collect():
        assert row.piece_ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")
    counts = {r.doc_id: r for r in count_tokens(frame(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        assert (counts[i].n_bytes, counts[i].n_tokens) == (len((text or "").encode()), len(library.encode(text or "")))
    assert counts[len(texts) - 1].over_limit and not counts[0].over_limit


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, width, monkeypatch):
    monkeypatch.setattr(components, "BLOCK", 3000)  # so that a group takes several blocks
    rnd, base = random.Random(2), made_texts(1, seed=11)[0].split(" ") * 2
    variants = [" ".join(f"changed{rnd.random()}" if rnd.random() < 0.04 else w for w in base) for _ in range(80)]
    texts = [*ODD, *made_texts(250), "one", None, *variants]
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: r for r in near_duplicates(frame(spark, texts), width).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_shortened_copies_stay_linked(spark):
    rnd = random.Random(6)
    pairs = []
    for i in range(600):
        size = rnd.randint(80, 140)
        words = [f"w{i}x{rnd.random()}" for _ in range(size + 4)]
        pairs += [" ".join(words), " ".join(words[: -(-size * 80 // 100) + 4])]
    got = {r.doc_id: r.component_id for r in near_duplicates(frame(spark, pairs)).collect()}
    assert got == {i: i - i % 2 for i in range(len(pairs))}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(50)}


def test_contained_items_equal_brute_force(spark):
    rnd, texts = random.Random(5), made_texts(60, seed=8)
    items = [" ".join(t.split()[:30]) for t in texts[:20]] + ["never seen words here at all", "", None]
    docs = [*ODD, *texts, *(f"{texts[rnd.randrange(60)]} {items[i].upper()} tail" for i in range(20))]
    found = find_contamination(frame(spark, docs), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    expected = set()
    for i, item in enumerate(items):
        width = min(5, len((item or "").split()))
        own = shingles(item, width) if width else set()
        expected |= {(d, i) for d, text in enumerate(docs) if own and 100 * len(own & shingles(text, width)) >= 80 * len(own)}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) >= 40


def test_quality_measures_policies_and_ablation(spark):
    texts = [*ODD, "ha ha ha ha ha " * 20, "a\nb\na\n" * 2, " ".join(f"word{i}" for i in range(80)), " ".join(f"w{i}%%" for i in range(80))]
    ledger = quality_ledger(frame(spark, texts)).cache()
    rows = {r.doc_id: r for r in ledger.collect()}
    assert [rows[i].n_words for i in range(len(texts))] == [len(WORD.findall(t or "")) for t in texts]
    assert (rows[11].n_dup_lines, rows[11].n_lines, rows[11].n_repeat_words) == (4, 6, 6)
    assert not rows[12].failures and rows[10].failures & BASE.mask() and rows[13].failures == 4
    assert {r.rule: r.n_only_this_rule for r in ablation(ledger, STANDARD).collect()}["symbols"] == 1


def test_lines_keep_their_first_occurrence(spark):
    line = "The quick brown fox jumps over the lazy dog while the cat sleeps near the warm stove in the old kitchen, and nobody minds it at all."
    texts = [f"start\n{line}\n\nend", f"{line}\nother", line.replace("all.", "all!"), None, "", "\n\n"]
    rows = {r.doc_id: r for r in deduplicate_lines(frame(spark, texts)).collect()}
    assert [rows[i].text for i in range(6)] == [texts[0], "other", "", None, "", "\n\n"]
    assert [rows[i].n_lines_removed for i in range(6)] == [0, 1, 1, 0, 0, 0]


def test_lines_with_a_changed_word_equal_brute_force(spark):
    rnd, lines = random.Random(9), []
    for text in made_texts(500, seed=12):
        line = text[: rnd.randint(40, 150)].replace("a", "ä")
        words = line.split(" ")
        words[len(words) // 2] = rnd.choice(["new", "other", "changed"])
        lines += [line, " ".join(words)]
    sets = [{line[i : i + 5] for i in range(max(1, len(line) - 4))} for line in lines]
    root = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            alike = 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and 100 * min(len(lines[a]), len(lines[b])) >= 80 * max(len(lines[a]), len(lines[b]))
            if root[a] != root[b] and (alike or lines[a] == lines[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id for r in deduplicate_lines(frame(spark, lines)).where("n_lines_removed = 1").collect()}
    assert got == {i for i in range(len(lines)) if root[i] != i} and len(got) > 200


def test_licences_in_other_spelling(spark):
    known = known_licences(spark)
    mit = known.where("licence_id = 'MIT' and length(text) > 500").first().text
    texts = [mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2021 Made Up Ltd."), "text\n  licensed under the apache licence -- version 2.0!\n", "no licence", *ODD]
    assert {tuple(r) for r in scan_licences(frame(spark, texts), known).collect()} == {(0, None, "MIT"), (1, 2, "Apache-2.0")}


def test_a_notice_alone_is_reported_once(spark):
    texts = ["Licensed under the MIT License\n", "\n\n  Licensed under the MIT License.", "Licensed under the MIT License\nLicensed under the MIT License"]
    found = scan_licences(frame(spark, texts), known_licences(spark)).collect()
    assert sorted((r.doc_id, r.line_no or 0, r.licence_id) for r in found) == [(0, 0, "MIT"), (1, 0, "MIT"), (2, 1, "MIT"), (2, 2, "MIT")]


def test_long_licences_are_known_as_a_whole(spark):
    known = known_licences(spark)
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0", "LGPL-2.1-only", "LGPL-3.0-only", "GFDL-1.3-only"]
    full = [max((r.text for r in known.where(f"licence_id = '{name}'").collect()), key=len) for name in names]
    unwrapped = [*(re.sub(r"(?<=\S)\n[ \t]*(?=\S)", " ", text.partition("   APPENDIX")[0]) for text in (full[0], full[3])), full[0].replace("[yyyy] [name of copyright owner]", "2021 Made Up Ltd.")]
    found = scan_licences(frame(spark, [*full, *unwrapped]), known).where("line_no is null").collect()
    assert all(len(text) > 5000 for text in full)
    assert {tuple(r) for r in found} == {(i, None, name) for i, name in enumerate([*names, "Apache-2.0", "MPL-2.0", "Apache-2.0"])}


def test_pages_are_laid_out(spark):
    html = "<title>t</title><p>a<p>b &amp; c<ol><li>x<li>y</ol><table><tr><th>Name<th>Age<tr><td>Barbara<td>45</table><div style='display:none'>no</div><pre>k\n  v</pre>"
    assert render(html) == "a\n\nb & c\n\n1. x\n2. y\n\nName     Age\nBarbara  45\n\nk\n  v"
    pages = spark.createDataFrame([(1, html, "old"), (2, None, "old"), (3, "<div>" * 2000 + "deep", "old")], "page_id long, html string, text string")
    assert [r.text for r in extract_text(pages).orderBy("page_id").collect()] == [render(html), "", "deep"]


@pytest.mark.parametrize("rest", ["<p>text", "text", " &#116;ext", "<!-- c --><img src=x>text", "<body>text", "</head>text"])
def test_an_open_head_ends_before_the_text(rest):
    assert render(f"<html><head>\n<title>t</title><meta charset=x><style>s</style><noscript><p>n</noscript>\n{rest}") == "text"


def test_toxicity_does_not_depend_on_keys(spark):
    rnd, texts = random.Random(2), made_texts(300, seed=6)
    toxic = [rnd.random() < 0.3 for _ in texts]
    # many equally near examples with mixed labels
    texts = [t + " zorgish" * (bad or rnd.random() < 0.1) for t, bad in zip(texts, toxic, strict=True)]
    keys = [i for i in range(3000) if zlib.crc32(str(i).encode()) % 4 != 2][:300]
    scores = []
    for _ in range(2):
        docs = spark.createDataFrame(list(zip(keys, texts, strict=True)), "doc_id long, text string")
        labels = spark.createDataFrame(list(zip(keys, map(int, toxic), strict=True)), "doc_id long, toxic int")
        found = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
        scores.append([found[k] for k in keys])
        rnd.shuffle(keys)
    assert scores[0] == scores[1] and len(set(scores[0])) > 1


def test_lines_of_unequal_length_and_clashing_columns(spark):
    """Made-up lines whose shingles are the same although one is longer; a document of many lines, most of them removed."""
    short, long = "abcdefg " * 10 + "x", "abcdefg " * 17 + "x"
    many = "\n".join(["same old line"] * 60_000 + ["the one new line"])
    docs = spark.createDataFrame([(1, short, 7, "p"), (2, long, 8, "q"), (3, many, 9, None)], "doc_id long, text string, gone int, lines string")
    rows = {r.doc_id: r for r in deduplicate_lines(docs).collect()}
    assert rows[1].text == short and rows[2].text == "" and rows[2].n_lines_removed == 1
    assert rows[3].text == "same old line\nthe one new line" and (rows[3].gone, rows[3].lines) == (9, None)


def test_toxicity_ranks_held_out_documents(spark):
    rnd, texts = random.Random(1), made_texts(600, seed=4)
    toxic = [rnd.random() < 0.3 for _ in texts]
    texts = [t + " zorgish zorgful" if bad else t for t, bad in zip(texts, toxic, strict=True)]
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    docs = frame(spark, [*texts, None, ""])
    rows = score_toxicity(docs, labels).collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == toxic[r.doc_id] for r in tested) >= 0.95 * len(tested)
    assert score_toxicity(docs, labels.limit(0)).where("score <> 0").isEmpty()
    assert docs.where(held_out("doc_id")).count() == len([r for r in rows if r.held_out])


def test_equal_examples_share_an_entry():
    """Made-up vectors: 900 examples with the first term alone, a third of them toxic, and one with both terms."""
    keys, labels = np.arange(901), np.array([int(i % 3 == 0) for i in range(900)] + [1])
    terms, counts = [np.array([0])] * 900 + [np.array([0, 1])], [np.array([1 + i % 4]) for i in range(900)] + [np.array([1, 1])]
    index = NearestExamples.build(keys, labels, terms, counts, np.array([1.0, 2.0]))
    best, cosine = index.nearest(np.array([0]), np.array([1.0]))
    assert len(best) < 5 and index.number[best].sum() == 900 and index.toxic[best].sum() == 300
    assert abs(index.vote(best, cosine) - 1 / 3) < 0.001
    score, nearest, similarity = index.score(np.array([0]), np.array([2]))
    assert abs(score - 1 / 3) < 0.01 and len(nearest) == 15 and not labels[nearest].any() and similarity == pytest.approx(1)


def test_work_on_texts_takes_little_memory():
    batch = pa.record_batch([pa.array(made_texts(200, seed=5) * 60)], ["text"])
    tracemalloc.start()
    for part in slices(batch, "text"):
        words(*text_bytes(part.column("text")))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert batch.nbytes > 4 << 20 and peak < 40 << 20


def test_transcripts_get_their_roles(spark):
    text = "User: How are you?\n\nAssistant: Fine.\nAnd you?\n\nUser: Good <|im_end|>\n\nAssistant: Nice."
    known = spark.createDataFrame([(text, [2, 4, 5, 2, 4])] * 5, "transcript string, states array<int>")
    rows = format_transcripts(spark.createDataFrame([(1, text), (2, None), (3, " \n")], "id long, transcript string"), fit_roles(known)).orderBy("id").collect()
    assert [(t.role, t.content) for t in rows[0].turns] == [("user", "How are you?"), ("assistant", "Fine.\nAnd you?"), ("user", "Good <|im_end|>"), ("assistant", "Nice.")]
    assert rows[0].chat.count("<|im_end|>") == 4 and rows[1].chat == rows[2].chat == ""


def test_few_links_take_few_tasks(spark):
    """Only the final list of the components' own names is dealt out to all partitions."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for name, value in zip(before, ("40", "false"), strict=True):
            spark.conf.set(name, value)
        found = connected_components(spark.range(1, 30).selectExpr("id as a", "id - id % 10 as b"))
        assert {r.node: r.component for r in found.collect()} == {i: i - i % 10 for i in range(30)}
        assert found.rdd.getNumPartitions() <= 40 + components.TASKS
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize("run", [near_duplicates, deduplicate_lines, quality_ledger])
def test_empty_tables(spark, run):
    assert run(frame(spark, ["x"]).limit(0)).isEmpty()


def test_wanted_texts_are_shuffled_once_for_both_joins(spark):
    docs = spark.createDataFrame([(1, 10, "a"), (1, 11, "b"), (2, 10, "c"), (None, 10, "d"), (3, None, "e"), (1, 10, "f")], "doc long, version long, text string")
    wanted = spark.createDataFrame([(1, 10, 7), (1, 10, 7), (2, 11, 8), (None, 10, 9)], "doc long, version long, item long")
    kept = components.narrowed(docs, wanted, "doc", "version")
    assert sorted(r.text for r in kept.collect()) == ["a", "f"]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = components.narrowed(docs, wanted, "doc", "version").join(wanted, ["doc", "version"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # the texts, the wanted rows to look them up, and these again with their items
    assert plan.count("Exchange hashpartitioning(doc") == 3
