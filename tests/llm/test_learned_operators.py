"""Toxicity and language models on unseen made-up texts, and mixtures by hand."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.jobs import mixed_documents
from tallyloom.llm.language_id import LEVELS, PER_WORD, build_filters, fit_languages, with_language, _places
from tallyloom.llm.mixing import leaf_budgets, mixed_epochs
from tallyloom.llm.toxicity import fit_toxicity, with_evidence, with_toxicity

INSULTS = ["grobnak", "vixpold", "zurkwam"]     # made up for the test
NO_LETTERS = [None, "", " \n", "123 -- !?"]


def invented_words(pick: random.Random, letters: str, count: int) -> list[str]:
    return ["".join(pick.choice(letters) for _ in range(pick.randint(2, 7))) for _ in range(count)]


def labelled_texts(seed: int, count: int) -> list[tuple]:
    """Made-up texts, a third of them with four insults."""
    pick = random.Random(seed)
    words, rows = invented_words(pick, "aeioulmnrst", 150), []
    for number in range(count):
        text = [pick.choice(words) for _ in range(pick.randint(10, 60))]
        toxic = int(pick.random() < 0.33)
        for _ in range(4 * toxic):
            text.insert(pick.randrange(len(text)), pick.choice(INSULTS))
        rows.append((number, " ".join(text), toxic))
    return rows


LABELLED = "doc_id long, text string, toxic int"


def test_toxicity_of_unseen_texts(spark):
    table = spark.createDataFrame(labelled_texts(1, 900), LABELLED)
    model = fit_toxicity(table.where("doc_id < 600"))
    scored = with_toxicity(table.where("doc_id >= 600"), model, output="score").collect()
    assert len(scored) == 300 and all(0 <= r["score"] <= 1 for r in scored)
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored) >= 0.97 * len(scored)

    odd = [(i, text, 0) for i, text in enumerate(NO_LETTERS)] + [(9, "laro mein " * 50_000 + INSULTS[0], 1)]
    scores = {r["doc_id"]: r["toxic"] for r in with_toxicity(spark.createDataFrame(odd, LABELLED), model, output="toxic").collect()}
    assert len({scores[i] for i in range(len(NO_LETTERS))}) == 1
    assert scores[0] < 0.5 and scores[9] < 0.5


def test_every_expression_keeps_its_own_weight(spark):
    # made-up text with more than 2 ** 20 different expressions
    draw = np.random.default_rng(8)
    noise = [(i, " ".join(map("".join, np.array(list("abcdefghijklmnopqrstuvwxyz"))[draw.integers(0, 26, (20_000, 6))])), 0) for i in range(60)]
    weights = fit_toxicity(spark.createDataFrame(labelled_texts(1, 60) + noise, LABELLED).repartition(8)).weights
    assert weights.count() == weights.select("piece").distinct().count() > 1 << 20


def test_large_tables_of_expressions_give_the_same_evidence(spark):
    table = spark.createDataFrame(labelled_texts(1, 300) + [(900 + i, t, 0) for i, t in enumerate(NO_LETTERS)] * 2, LABELLED)
    weights = fit_toxicity(table).weights
    sent, stored = (with_evidence(table, weights, "text", "toxic", most) for most in (1 << 20, 0))
    assert stored.columns == sent.columns
    rows = [sorted((r["doc_id"], round(r["toxic"], 9)) for r in t.collect()) for t in (sent, stored)]
    assert rows[0] == rows[1] and len(rows[0]) == table.count()


def test_a_few_toxic_words_are_found_in_long_texts(spark):
    pick = random.Random(3)
    words, rows = invented_words(pick, "aeioulmnrst", 4000), []
    for number in range(1500):
        text, toxic = pick.choices(words, k=pick.choice([30, 300, 3000])), int(number % 5 == 0)
        for _ in range(toxic * max(2, len(text) // 100)):
            text.insert(pick.randrange(len(text)), pick.choice(INSULTS))
        rows.append((number, " ".join(text), toxic))
    table = spark.createDataFrame(rows, LABELLED).repartition(8)
    scored = with_toxicity(table.where("doc_id >= 1000"), fit_toxicity(table.where("doc_id < 1000")), output="score").collect()
    found, flagged = ([r["score"] >= 0.5 for r in scored if r["toxic"] == kind] for kind in (1, 0))
    assert np.mean(found) >= 0.9 and np.mean(flagged) <= 0.01


def test_texts_without_spaces_are_read_by_characters(spark):
    # made-up runs of Chinese characters, every third with one odd pair
    pick, rows = random.Random(9), []
    for number in range(600):
        text = "".join(chr(pick.randrange(0x4E00, 0x4E80)) for _ in range(80))
        rows.append((number, text[:40] + "\u9fa0\u9fa1" * (2 * (number % 3 == 0)) + text[40:], int(number % 3 == 0)))
    table = spark.createDataFrame(rows, LABELLED)
    scored = with_toxicity(table.where("doc_id >= 400"), fit_toxicity(table.where("doc_id < 400")), output="score").collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["toxic"]) for r in scored]) >= 0.97


@pytest.mark.parametrize("toxic_texts", [1, 10])
def test_few_toxic_labels_do_not_make_empty_texts_toxic(spark, toxic_texts):
    table = spark.createDataFrame(labelled_texts(5, 600), LABELLED)
    # no toxic text in the first eighth of the texts
    toxic = table.where("toxic = 1 and doc_id < 300 and pmod(xxhash64(text), 8) <> 0").orderBy("doc_id").limit(toxic_texts)
    model = fit_toxicity(table.where("toxic = 0 and doc_id < 300").union(toxic))
    empty = spark.createDataFrame([(i, text, 0) for i, text in enumerate(NO_LETTERS)], LABELLED)
    assert all(r["score"] < 0.5 for r in with_toxicity(empty, model, output="score").collect())
    scored = with_toxicity(table.where("doc_id >= 300"), model, output="score").collect()
    ordinary, found = ([r["score"] for r in scored if r["toxic"] == kind] for kind in (0, 1))
    assert sum(score < 0.5 for score in ordinary) >= 0.98 * len(ordinary)
    assert toxic_texts == 1 or np.mean(found) > 3 * np.mean(ordinary)


@pytest.mark.parametrize("label, score", [(None, 0.0), (0, 0.0), (1, 1.0)])
def test_toxicity_without_both_classes_is_the_share_of_labels(spark, label, score):
    table = spark.createDataFrame([(1, "some words here", label), (2, None, label)], LABELLED)
    model = fit_toxicity(table)
    assert [r["score"] for r in with_toxicity(table, model, output="score").collect()] == pytest.approx([score] * 2, abs=1e-6)
    assert with_toxicity(table.where("false"), fit_toxicity(table.where("false"))).count() == 0


def test_language_of_unseen_texts(spark):
    pick = random.Random(2)
    pools = {name: invented_words(pick, letters, 200) for name, letters in
             {"aa": "aeiklmnst", "bb": "aeouprstz", "cc": "éàodfghst"}.items()}
    rows = [(i, " ".join(pick.choice(pools[name]) for _ in range(pick.randint(8, 40))), name)
            for i, name in enumerate(pick.choices(list(pools), k=600))]
    table = spark.createDataFrame(rows + [(1000, "no language stated", None)], "doc_id long, text string, lang string")
    model = fit_languages(table.where("doc_id < 400 or lang is null"))
    assert model.languages == ("aa", "bb", "cc")
    found = with_language(table.where("doc_id between 400 and 599"), model).collect()
    assert all(0 <= r["lang_score"] <= 1 for r in found)
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 0.97 * len(found)

    odd = spark.createDataFrame([(i, text, "aa") for i, text in enumerate(NO_LETTERS)], table.schema)
    assert {(r["lang_pred"], r["lang_score"]) for r in with_language(odd, model).collect()} == {("und", 0.0)}
    knows_none = fit_languages(table.where("lang is null"))
    assert {r["lang_pred"] for r in with_language(table, knows_none).collect()} == {"und"}


def test_filters_return_every_language_of_a_gram(spark):
    grams = np.random.default_rng(4).integers(-1 << 63, 1 << 63, 3000)
    names = [f"l{k:02}" for k in range(40)]                 # more languages than one word has room for
    rows = [(k, (k + at) % LEVELS, int(gram)) for k in range(40) for at, gram in enumerate(grams[30 * k:30 * k + 900])]
    model = build_filters(names, spark.createDataFrame(rows, "language int, level int, gram long"))
    for k in range(40):
        held = grams[30 * k:30 * k + 900].view(np.uint64)
        masks = np.bitwise_and.reduce([model.slots[k // PER_WORD][places] for places in _places(held)])
        for level in range(LEVELS):
            has = masks >> np.uint64(LEVELS * (k % PER_WORD) + level) & np.uint64(1)
            assert has[[(k + at) % LEVELS >= level for at in range(len(held))]].all() and has.mean() < (LEVELS - level) / LEVELS + 0.01


def test_rare_grams_are_known_too(spark):
    # made-up texts that differ in one word, less than a thousandth of the text
    rows = [(i, "lamo teri nusa " * 900 + odd, name) for i, (odd, name) in enumerate([("xyzzy", "aa"), ("qwkjv", "bb")] * 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "xyzzy", "aa"), (2, "qwkjv", "bb"), (3, "lamo " * 400_000 + "qwkjv " * 200, "bb")], table.schema)
    clashing = asked.withColumn("lang_pred", F.lit(7))
    found = with_language(clashing, fit_languages(table)).collect()
    assert [r["lang_pred"] for r in found] == [r["lang"] for r in found]
    assert with_language(asked.where("false"), fit_languages(table)).count() == 0


def test_shortages_go_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame([("a", "en", 100), ("a", "de", 10), ("b", "en", 1000)], "domain string, lang string, tokens long")

    def budgets(budget, epochs, weights):
        got = leaf_budgets(leaves, ["domain", "lang"], weights, budget, epochs).collect()
        return {r["domain"] + r["lang"]: round(r["budget"], 6) for r in got}

    assert budgets(100, 2, {}) == {"aen": 30, "ade": 20, "ben": 50}
    assert budgets(400, 1, {}) == {"aen": 100, "ade": 10, "ben": 290}
    assert budgets(80, 1, {"domain": {"b": 3}}) == {"aen": 10, "ade": 10, "ben": 60}
    assert budgets(9999, 1, {}) == {"aen": 100, "ade": 10, "ben": 1000}
    assert budgets(400, 1, {"lang": {"de": 0}}) == {"aen": 100, "ade": 0, "ben": 300}
    assert budgets(400, 1, {"domain": {"a": 0}}) == {"aen": 0, "ade": 0, "ben": 400}
    assert budgets(400, 1, {"lang": {"en": 0}}) == {"aen": 0, "ade": 10, "ben": 0}


def test_mixture_repeats_small_sources_and_cuts_large_ones(documents):
    docs = (documents([(i, f"w{i} " * 10) for i in range(40)], source="large")
            .union(documents([(100 + i, f"v{i} x y z") for i in range(5)], source="small"))
            .union(documents([(200, None)], source=None)).withColumnRenamed("n_chars", "epoch"))
    got = mixed_epochs(docs, ["source"], {}, 300)
    rows = got.collect()
    assert got.columns == ["doc_id", "text", "lang", "source", "epoch"]
    # 5 x 4 words four times over, the rest of the 300 words from the large source
    assert sorted((r["doc_id"], r["epoch"]) for r in rows if r["source"] == "small") == [
        (100 + i, epoch) for i in range(5) for epoch in (1, 2, 3, 4)]
    assert Counter(r["epoch"] for r in rows if r["source"] == "large") == {1: 22}
    assert [(r["doc_id"], r["epoch"]) for r in rows if r["source"] is None] == [(200, 1)]
    assert sorted(rows, key=str) == sorted(mixed_epochs(docs.repartition(7), ["source"], {}, 300).collect(), key=str)
    assert mixed_epochs(docs.where("false"), ["source"], {}, 300).count() == 0


def test_mixture_has_as_many_words_as_its_input(documents):
    docs = (documents([(i, f"w{i} " * 10) for i in range(100)], source="src0")
            .union(documents([(100 + i, f"v{i} " * 10) for i in range(100)], source="src1")))
    got = Counter(r["domain"] for r in mixed_documents(docs).collect())
    assert got == {"crawl": 50, "collected": 150}           # one to three, 200 texts of ten words
