"""Personal data in texts: proposed by patterns, confirmed, weighed by context.

A pattern proposes spans of each kind.  Where the kind has a check - the Luhn
sum of a card number, the remainder modulo 97 of an account number, the range of
an address part - a span that fails it is dropped.  Words nearby then raise the
span's score.  E-mail and IP addresses, card numbers and international phone
numbers are certain enough without them; other kinds count only if their score
reaches a threshold.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.text_blocks import limit_batches, returning_memory

CONTEXT = 40                # characters before and after a span in which words count
CONTEXT_GAIN = 0.3          # added to the score if one of the kind's words is there
LEAST_SCORE = 0.5
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Every second digit from the right doubled, the digits of all add up to a multiple of 10."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def is_address(text: str) -> bool:
    """Four numbers up to 255, however many zeros lead them."""
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) < 4 and int(part or 0) <= 255 for part in parts)


def is_account(text: str) -> bool:
    """An IBAN: country and check digits moved to the end, letters read as
    numbers from 10, the remainder modulo 97 is 1."""
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def is_social_security(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses.  The part before each '@' is found backwards
    from it, so long runs of letters cost no second look."""
    free = 0
    for match in DOMAIN.finditer(text):
        at = match.start()
        before = text[max(free, text.rfind("@", free, at) + 1):at]
        size = len(before) - len(before.rstrip(LOCAL_PART))
        if size:
            free = match.end()
            yield at - size, free


def pattern_spans(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    find = re.compile(pattern).finditer
    return lambda text: (match.span() for match in find(text))


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found, checked and scored."""

    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float                # without words nearby
    words: tuple[str, ...]
    needs: str = ""             # a text without this character has no such span


# Runs of digits are taken whole (possessive), so a long one is read once.
KINDS = (
    Kind("email", email_spans, lambda text: True, 0.7, ("mail", "contact", "write"), "@"),
    Kind("ip", pattern_spans(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"), is_address, 0.6,
         ("ip", "host", "address", "server"), "."),
    Kind("card", pattern_spans(r"[0-9](?:[ -]?[0-9])++"), is_card, 0.7, ("card", "credit", "visa", "payment")),
    Kind("phone", pattern_spans(r"\+[0-9][ ().0-9-]+[0-9]"), lambda text: 8 <= len(digits_of(text)) <= 15, 0.6,
         ("phone", "call", "tel", "mobile", "fax"), "+"),
    Kind("iban", pattern_spans(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
         is_account, 0.7, ("iban", "account", "bank")),
    Kind("social_security", pattern_spans(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), is_social_security, 0.3,
         ("ssn", "social security"), "-"),
    Kind("local_phone", pattern_spans(r"(?<![0-9] )(?<![0-9+.(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])"),
         lambda text: True, 0.3, ("phone", "call", "tel", "mobile", "fax")),
)
NEARBY = {kind.name: re.compile(r"\b(?:" + "|".join(kind.words) + r")\b", re.IGNORECASE).search for kind in KINDS}


def personal_spans(text: str, least_score: float = LEAST_SCORE) -> Iterator[tuple[str, int, int, float]]:
    """Kind, start, end and score of each span, by kind and start; places count
    code points."""
    for kind in KINDS:
        if kind.needs not in text:
            continue
        for start, end in kind.propose(text):
            if not kind.confirm(text[start:end]):
                continue
            near = NEARBY[kind.name](text[max(0, start - CONTEXT):start]) or NEARBY[kind.name](text[end:end + CONTEXT])
            score = kind.score + (CONTEXT_GAIN if near else 0.0)
            if score >= least_score:
                yield kind.name, start, end, score


def with_personal_data(docs: DataFrame, text: str = "text", output: str = "spans",
                       least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with the personal data of each whole text, as a list of spans.

    Spans of one kind never overlap; those of different kinds may.  Null and
    empty texts have an empty list.  A column already named ``output`` is
    replaced; repeated rows and all other columns stay as they are.
    """
    limit_batches(docs.sparkSession)

    @F.arrow_udf(SPANS)
    @returning_memory
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows, offsets = [], [0]
            for value in texts:
                rows += personal_spans(value.as_py() or "", least_score)
                offsets.append(len(rows))
            kinds, starts, ends, scores = zip(*rows) if rows else ((),) * 4
            fields = [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(scores, pa.float64())]
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                           pa.StructArray.from_arrays(fields, names=["kind", "start", "end", "score"]))

    return docs.withColumn(output, find(F.col(text)))
