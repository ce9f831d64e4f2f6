"""The corpus pipeline on made-up documents with one planted case per stage."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

INSULTS = ["grobnak", "vixpold", "zurkwam"]     # made up for the test
CLEAN, TOXIC = range(300), range(300, 400)
COPIES, PASSAGE, LEAKED, EMPTY = (500, 501), 502, 503, (504, 505)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables of made-up texts: clean and toxic ones, two copies, a shared
    passage, a benchmark item inside a document, and texts without words."""
    pick = random.Random(6)
    words = ["".join(pick.choice("aeioulmnrst") for _ in range(pick.randint(3, 8))) for _ in range(2000)]
    prose = lambda size: [pick.choice(words) for _ in range(size)]
    texts = {i: prose(80) for i in CLEAN}
    for i in TOXIC:
        texts[i] = prose(60)
        for _ in range(6):
            texts[i].insert(pick.randrange(60), pick.choice(INSULTS))
    texts |= dict(zip(COPIES, (texts[0], texts[1])))
    item = prose(40)
    texts[PASSAGE] = prose(40) + texts[2][10:70] + prose(40)
    texts[LEAKED] = prose(60) + item + prose(60)
    rows = [(i, " ".join(text), "en", f"src{i % 3}") for i, text in texts.items()]
    rows += [(EMPTY[0], None, None, None), (EMPTY[1], "", "en", "src0"), (None, " ".join(prose(80)), "en", "src1")]
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(4).write.parquet(os.path.join(path, "documents.parquet"))
    labels = [(i, int(i in TOXIC)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string").write.parquet(
        os.path.join(path, "benchmark.parquet"))
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def texts_of(table) -> dict:
    rows = table.collect()
    found = {r["doc_id"]: r["text"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_toxic_documents_go(spark, folder, docs):
    kept = texts_of(corpus_pipeline.drop_toxic(spark, docs, folder))
    assert len(kept.keys() & set(TOXIC)) <= 2
    assert len(kept.keys() & set(CLEAN)) >= len(CLEAN) - 2
    assert {None, *EMPTY} <= kept.keys()


def test_one_document_of_each_group_stays(spark, folder, docs):
    before = texts_of(docs)
    repeated = docs.union(docs.where("doc_id = 7")).withColumnRenamed("source", "fingerprint")
    stage = corpus_pipeline.drop_near_duplicates(spark, repeated, folder)
    assert stage.columns == repeated.columns
    assert before.keys() - texts_of(stage).keys() == {*COPIES, EMPTY[1]}


def test_repeated_passages_are_cut_from_later_documents(spark, folder, docs):
    before, stage = texts_of(docs), corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    after = texts_of(stage)
    assert stage.columns == docs.columns and stage.where("n_chars <> length(text)").count() == 0
    assert before.keys() - after.keys() == set(COPIES)
    assert {i for i in after if after[i] != before[i]} == {PASSAGE}
    passage = " ".join(before[2].split()[10:70])
    assert passage in before[PASSAGE] and len(after[PASSAGE]) <= len(before[PASSAGE]) - len(passage)
    assert before[PASSAGE].startswith(after[PASSAGE][:200])


def test_benchmark_text_goes(spark, folder, docs):
    kept = texts_of(corpus_pipeline.drop_benchmark_text(spark, docs, folder))
    assert texts_of(docs).keys() - kept.keys() == {LEAKED}


def test_all_stages_in_turn(spark, folder, docs):
    mixture = corpus_pipeline.run(spark, folder)
    assert set(mixture.columns) == {*docs.columns, "domain", "epoch"}
    ids = {r["doc_id"] for r in mixture.collect()}
    assert ids and not ids & {*COPIES, LEAKED} and len(ids & set(TOXIC)) <= 2


def test_empty_tables_give_an_empty_mixture(spark, folder, docs, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
