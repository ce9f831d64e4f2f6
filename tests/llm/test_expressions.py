"""Counts and weights of expressions against the same worked out text by text."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tallyloom.llm.text_blocks import letter_blocks
from tallyloom.llm.toxicity import FEWEST_STRONGEST, STRONGEST_PART, _pieces, strongest_evidence

# Made-up words and texts; rows without a text or without letters are among them.
WORDS = ["ba", "mu", "tilo", "éra", "sonk", "vexi", "o"]
pick = random.Random(6)
TEXTS = [None, "", "12 - !", "Ba", *[", ".join(pick.choices(WORDS, k=size)) + "." for size in (1, 3, 40, 700)]] * 2


def key(word: str) -> int:
    (_, _, letters, rows), = letter_blocks(pa.array([word]))
    return int(_pieces(letters, rows)[0][0])


def test_evidence_is_the_mean_of_the_strongest_weights():
    weights = {key(word): weight for word, weight in zip(WORDS[:-1], [0.5, -1.0, 2.25, -0.25, 0.0, 1.5])}
    pieces = np.array(sorted(weights))
    got = strongest_evidence(pa.array(TEXTS), pieces, np.array([weights[piece] for piece in pieces]))
    for text, evidence in zip(TEXTS, got):
        found = sorted((weights.get(key(word), 0.0) for word in (text or "").strip(".").split(", ") if word.isalpha()), reverse=True)
        part = max(len(found) // STRONGEST_PART, FEWEST_STRONGEST)
        assert evidence == sum(found[:part]) / part


def test_repeated_words_are_looked_up_once(monkeypatch):
    pieces, asked, look_up = np.array([key("ba")]), [], np.searchsorted

    def counted(table, values, *more, **named):
        if table is pieces:
            asked.append(len(values))
        return look_up(table, values, *more, **named)

    monkeypatch.setattr(np, "searchsorted", counted)
    assert list(strongest_evidence(pa.array(["ba mu " * 500] * 3), pieces, np.array([1.0]))) == [1.0] * 3
    assert asked == [2]
