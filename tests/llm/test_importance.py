"""Importance sampling against a plain word-by-word version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tallyloom.llm.importance import importance_sample, ranked, span_crcs

BUCKETS = 50


def features(text, most_words):
    lowered = re.sub(rb"[A-Z]+", lambda m: m.group().lower(), (text or "").encode())
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [b" ".join(words[i:i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run) % BUCKETS for run in runs]


def plain_sample(docs, target, percent, most_words, least_words, seed):
    """Rows of ``importance_sample``, computed one document at a time."""
    found = [(i, *features(text, most_words)) for i, text in docs]
    s = Counter(b for _, _, buckets in found for b in buckets)
    t = Counter(b for text in target for b in features(text, most_words)[1])
    s_all, t_all = s.total() + BUCKETS, t.total() + BUCKETS
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in range(BUCKETS)}
    rows = []
    for i, words, buckets in found:
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append([i, words, len(buckets), weight, weight + noise, None])
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[5] = rank
    return rows


def by_text(rows):
    return sorted(map(tuple, rows), key=repr)


def test_sample_matches_plain_version(spark, documents):
    pick = random.Random(5)
    words = ["Über", "a", "B2", "naïve", "x" * 300, "中文", "tail", "ÉCOLE"]
    prose = lambda size: pick.choice([" ", "-", " \n"]).join(pick.choices(words, k=size))
    texts = [(i, prose(pick.randint(0, 12))) for i in range(150)]
    texts += [(200, None), (201, ""), (202, "..."), (None, prose(9)), (7, texts[7][1]), (203, prose(40_000))]
    target = [prose(30), None, "tail tail"]
    table = documents(texts).withColumnRenamed("lang", "rank").withColumnRenamed("source", "weight")
    for most_words in (1, 3):
        got = importance_sample(table, documents(enumerate(target)), 30, most_words, BUCKETS, 5, seed=11)
        assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
        assert by_text(got.collect()) == by_text(plain_sample(texts, target, 30, most_words, 5, 11))


def test_empty_tables(spark, documents):
    none = documents([(1, "a")]).where("false")
    assert importance_sample(none, none, 10).count() == 0
    got = importance_sample(documents([(1, "a b"), (2, None)]), none, 100, least_words=0).collect()
    assert {r["doc_id"] for r in got if r["rank"]} == {1, 2}


def test_samples_resemble_their_target(documents):
    texts = [(i, " ".join([("sea" if i % 10 == 0 else "sand") + str(i % 7)] * 30)) for i in range(1000)]
    got = importance_sample(documents(texts), documents([(1, "sea0 sea1 sea2 sea3 sea4 sea5 sea6")]), 10)
    assert {r["doc_id"] for r in got.where("rank is not null").collect()} == set(range(0, 1000, 10))


def test_crcs_of_spans():
    data = np.random.default_rng(1).integers(0, 256, 5000).astype(np.uint8)
    starts = np.arange(0, 4000, 7)
    ends = starts + np.arange(len(starts)) % 400
    assert span_crcs(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]


def test_ranks_count_on_over_many_tasks(spark):
    rows = spark.range(3000).selectExpr("id", "id % 5 as score").repartition(9)
    got = {r["id"]: r["rank"] for r in ranked(rows, [rows["score"].desc(), rows["id"].asc()], 2000).collect()}
    order = sorted(range(3000), key=lambda i: (-(i % 5), i))
    assert got == {i: rank if rank <= 2000 else None for rank, i in enumerate(order, 1)}
