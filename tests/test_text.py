"""Text jobs: token rules, whole-line grep, samples, sketches, written outputs."""

from __future__ import annotations

import collections
import glob
import hashlib
import math
import os
import re

import pytest

from tallyloom.operators.aggregates import (
    heavy_hitters, top_words, word_count, word_count_by_initial)
from tallyloom.operators.filters import grep, sample_keyed, sample_percent
from tallyloom.plans import text

LINES = ["Map map map,", "  note apple map Queue", ""]


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def python_tokens(line):
    return re.findall(r"[^ \t\n\r\f]+", line)


def test_word_count_keeps_case_and_punctuation(spark):
    got = {r.word: r["count"] for r in word_count(lines_df(spark, LINES)).collect()}
    assert got == {"map": 2, "Map": 1, "map,": 1, "note": 1, "apple": 1, "Queue": 1}


def test_m_to_q_buckets(spark):
    got = {r.word: (r["count"], r.bucket)
           for r in word_count_by_initial(lines_df(spark, LINES)).collect()}
    assert got == {"map": (2, 0), "Map": (1, 0), "map,": (1, 0), "note": (1, 1), "Queue": (1, 4)}


def test_separators(spark):
    # vertical tab and no-break space do not separate; the other five do
    line = "a\tb\nc\rd\fe f\x0bg h i  j"
    got = sorted(r.word for r in word_count(lines_df(spark, [line, " ", "\t"])).collect())
    assert got == sorted(["a", "b", "c", "d", "e", "f\x0bg", "h i", "j"])


def test_grep_whole_line(spark):
    df = lines_df(spark, LINES)
    assert grep(df, "map").count() == 0
    assert sorted(r.line for r in grep(df, ".*map.*").collect()) == sorted(LINES[:2])
    alt = lines_df(spark, ["a", "b", "ab", "xa", ""])
    assert sorted(r.line for r in grep(alt, "a|b").collect()) == ["a", "b"]
    assert [r.line for r in grep(alt, "x?").collect()] == [""]
    # '.' does not cross line terminators
    term = lines_df(spark, ["Ab.", "A\rb.", "A b.", "A\u0085b!", "A\x0bb?"])
    assert sorted(r.line for r in grep(term, "[A-Z].*[.!?]").collect()) == ["A\x0bb?", "Ab."]


def test_top_words_order_and_rank(spark):
    df = lines_df(spark, ["b a c b a z", "Z z"])
    got = [(r.word, r["count"], r.rank) for r in top_words(word_count(df), 3).collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("z", 2, 3)]


def test_sample_percent_bounds_and_repeatability(spark, sf_mid):
    df = text.corpus(spark, sf_mid)
    n, p = df.count(), 0.10
    a = sample_percent(df, 10, seed=3)
    k = a.count()
    assert abs(k - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1
    assert sorted(r.line for r in a.collect()) == sorted(r.line for r in
                                                         sample_percent(df, 10, seed=3).collect())
    assert sample_percent(df, 0.5, seed=1).count() < n * 0.02


def test_keyed_sample_matches_md5_rule(spark, sf_small):
    df = text.corpus(spark, sf_small)
    lines = [r.line for r in df.collect()]

    def keep(line):
        h = int.from_bytes(hashlib.md5(f"42:{line}".encode()).digest()[:8], "big")
        return h / 2 ** 64 < 0.10
    want = sorted(x for x in lines if keep(x))
    got = sorted(r.line for r in sample_keyed(df, 10, 42).collect())
    assert got == want
    assert sample_keyed(df, 100, 42).count() == len(lines)
    assert sample_keyed(df, 0, 42).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketches_within_bounds(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    lines = [r.line for r in text.corpus(spark, base).collect()]
    counts = collections.Counter(t for line in lines for t in python_tokens(line))
    est = text.distinct_words_approx(spark, base).collect()[0].distinct_words_estimate
    assert abs(est - len(counts)) <= 0.05 * len(counts)
    total = sum(counts.values())
    heavy = {r.word: r["count"] for r in text.heavy_hitter_words_approx(spark, base).collect()}
    for word, c in counts.items():
        if c >= 0.005 * total:
            assert word in heavy
        if c < 0.004 * total:
            assert word not in heavy
    assert all(abs(heavy[w] - counts[w]) <= 0.001 * total for w in heavy)


def test_heavy_hitters_threshold(spark):
    counts = spark.createDataFrame([("a", 60), ("b", 39), ("c", 1)], "word string, count long")
    assert sorted(r.word for r in heavy_hitters(counts, 0.39).collect()) == ["a", "b"]


def test_bucketed_outputs_sorted_by_word(spark, sf_small, out_dir):
    counts = text.word_count_m_to_q(spark, sf_small)
    text.write_bucketed_word_counts(counts, out_dir)
    total = 0
    for folder in glob.glob(os.path.join(out_dir, "route=*")):
        bucket = int(folder.rsplit("=", 1)[1])
        words = []
        for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
            with open(part, encoding="utf-8", newline="\n") as fh:
                words += [line.rstrip("\n").rsplit("\t", 1)[0] for line in fh]
        assert words == sorted(words, key=lambda w: w.encode("utf-8"))
        assert all("mnopq"[bucket] == w[0].lower() for w in words)
        total += len(words)
    assert total == counts.count()


def test_word_count_text_output(spark, out_dir):
    counts = word_count(lines_df(spark, LINES))
    text.write_word_counts(counts, out_dir)
    got = sorted(r.value for r in spark.read.text(out_dir).collect())
    assert got == sorted(["map\t2", "Map\t1", "map,\t1", "note\t1", "apple\t1", "Queue\t1"])


def test_writers_never_replace_existing_output(spark, scratch_dir):
    keep = os.path.join(scratch_dir, "keep.txt")
    with open(keep, "w", encoding="utf-8") as fh:
        fh.write("earlier output\n")
    counts = word_count(lines_df(spark, LINES))
    with pytest.raises(Exception):
        text.write_word_counts(counts, scratch_dir)
    assert open(keep, encoding="utf-8").read() == "earlier output\n"
