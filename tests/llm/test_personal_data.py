"""Personal data in texts; every address and number here is made up for the test."""

from __future__ import annotations

import random
import re
import time

import pytest

from tallyloom.llm.jobs import CERTAIN_KINDS
from tallyloom.llm.personal_data import passes_luhn, personal_spans, with_personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": lambda: True, "ip": lambda: max(map(int, found.split("."))) <= 255,
            "card": lambda: 16 <= len(digits) <= 19 and passes_luhn(digits),
            "phone": lambda: 8 <= len(digits) <= 15}[kind]()


def found_in(text):
    return [(kind, text[start:end]) for kind, start, end, _ in personal_spans(text)]


def test_certain_kinds_match_their_plain_patterns():
    pick = random.Random(4)
    pieces = ["a.b", "@", "x-1", ".", "..", "@m.co", "12", "300", "0007", " ", "-", "+", "(", ")", "4", "4111111111111111",
              "+1 (132) 555-1352", "10.0.0.1", "é", "@@", "\n", "٣", "."]
    for _ in range(4000):
        text = "".join(pick.choices(pieces, k=pick.randint(1, 14)))
        plain = [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
                 for m in re.finditer(pattern, text) if holds(kind, m.group())]
        assert [span[:3] for span in personal_spans(text) if span[0] in CERTAIN_KINDS] == plain, text


@pytest.mark.parametrize("number, valid", [("4111111111111111", True), ("4111111111111112", False), ("0", True), ("59", True)])
def test_luhn(number, valid):
    assert passes_luhn(number) == valid


def test_checks_and_words_decide_on_other_kinds():
    assert found_in("IBAN GB82 WEST 1234 5698 7654 32.") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found_in("IBAN GB83 WEST 1234 5698 7654 32.") == []
    assert found_in("her SSN is 123-45-6789") == [("social_security", "123-45-6789")]
    assert found_in("her part is 123-45-6789") == found_in("her SSN is 000-45-6789") == []
    assert found_in("call (132) 555-1352 now") == [("local_phone", "(132) 555-1352")]
    assert found_in("order (132) 555-1352 now") == []
    assert found_in("call +1 (132) 555-1352 now") == [("phone", "+1 (132) 555-1352")]
    scores = {text: next(personal_spans(text))[3] for text in ("card 4111111111111111", "part 4111111111111111")}
    assert scores["card 4111111111111111"] > scores["part 4111111111111111"] >= 0.5


def test_tables_with_odd_rows(spark, documents):
    rows = [(1, None), (2, ""), (3, "é a@b.co"), (3, "é a@b.co"), (None, "10.0.0.1"), (4, "nothing")]
    got = with_personal_data(documents(rows).withColumnRenamed("lang", "spans"))
    assert sorted(got.columns) == ["doc_id", "n_chars", "source", "spans", "text"]
    spans = sorted((str(r["doc_id"]), [tuple(s)[:3] for s in r["spans"]]) for r in got.collect())
    assert spans == [("1", []), ("2", []), ("3", [("email", 2, 8)]), ("3", [("email", 2, 8)]), ("4", []), ("None", [("ip", 0, 8)])]
    assert with_personal_data(documents(rows).where("false")).count() == 0


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "+1", "a@", "@a.", "(", "AB12", "a.", "1-", " +1 ("])
def test_long_runs_take_time_in_proportion(unit):
    began = time.perf_counter()
    list(personal_spans(unit * (1_000_000 // len(unit))))
    assert time.perf_counter() - began < 10
