"""N-grams counted and hashed against the same done text by text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from tallyloom.llm.language_id import SIZES, _count_grams
from tallyloom.llm.text_blocks import SpanHasher, letter_blocks, letter_grams

# Made-up texts, some without letters or shorter than an n-gram.
TEXTS = ["lamo teri lamo", None, "", "7", "o", "nusa Lamo", "éo teri", "te"]


def test_a_task_counts_each_ngram_of_a_language_once():
    langs = ["aa", "aa", "bb", "bb", "aa", "bb", "aa", "bb"]
    batch = pa.RecordBatch.from_arrays([pa.array(TEXTS), pa.array(langs)], names=["text", "lang"])
    got = pa.Table.from_batches(_count_grams(iter([batch, batch.slice(4), batch.slice(0, 4)]))).to_pylist()
    want = {"aa": Counter(), "bb": Counter()}
    for text, lang in zip(TEXTS, langs):
        spelled = b" " + b"".join(word.encode() + b" " for word in (text or "").lower().split() if word.isalpha())
        want[lang].update({gram: 2 * uses for gram, uses in Counter(
            spelled[at:at + size] for size in SIZES for at in range(len(spelled) - size + 1)).items()})
    assert len({(row["lang"], row["gram"]) for row in got}) == len(got)
    for lang, uses in want.items():
        assert sorted(row["uses"] for row in got if row["lang"] == lang) == sorted(uses.values())


def test_ngrams_have_the_hashes_of_their_spans():
    (_, _, letters, rows), = letter_blocks(pa.array(TEXTS))
    for size, (hashes, each, owners) in zip(SIZES, letter_grams(letters, rows, SIZES)):
        starts = np.flatnonzero(rows[:1 - size] == rows[size - 1:])
        assert (hashes[each] == SpanHasher(letters).hashes(starts, starts + size)).all()
        assert (owners == rows[starts]).all()
