"""The stages of the corpus pipeline, each on documents made up for it."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=60):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("aeioustrnlm") for _ in range(rnd.randint(2, 8))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def test_repeated_lines_go_and_empty_documents_with_them(spark):
    line, near = prose(1), prose(1).replace(" ", "  ", 1)
    docs = documents(spark, [f"{line}\n{prose(2)}", f"{prose(3)}\n{near}", line, None, "", prose(4)])
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    rows = {r.doc_id: r for r in kept.collect()}
    assert kept.columns == docs.columns and rows.keys() == {0, 1, 3, 4, 5}
    assert rows[1].text == prose(3) and rows[1].n_chars == len(prose(3)) and rows[0].text == f"{line}\n{prose(2)}"


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [prose(5), prose(6), prose(5) + " end", prose(5), None, ""])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 4, 5}


def test_documents_with_benchmark_items_go(spark, tmp_path):
    item = prose(7, 20)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [prose(8), f"{prose(9)} {item.upper()} {prose(10)}", None, ""])
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 2, 3}


def test_toxic_documents_go(spark, tmp_path):
    toxic = [i % 3 == 0 for i in range(600)]
    spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, [prose(100 + i, 30) + (" zorgish zorgful" if bad else "") for i, bad in enumerate(toxic)])
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and len(ids & {i for i, bad in enumerate(toxic) if bad}) <= 10 and len(ids) >= 390
