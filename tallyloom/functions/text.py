"""Expressions over free text: tokens, initials and whole-line matching."""

from __future__ import annotations

from fractions import Fraction
from decimal import Decimal
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions import as_col

# A token is a maximal run of characters other than these five separators:
# space, tab, newline, carriage return and form feed.  Vertical tab and
# no-break space do not separate tokens.
TOKEN = r"[^ \t\n\r\f]+"


def tokens(text) -> Column:
    """``array<string>`` of the tokens of a line; case and punctuation kept."""
    return F.regexp_extract_all(as_col(text), F.lit(TOKEN), 0)


def whole_match(text, pattern: str) -> Column:
    """True when the entire text matches ``pattern``, not just a substring.

    ``\\A`` and ``\\z`` anchor at the absolute start and end, and the group
    makes alternation apply to the whole line.  '.' keeps Java's default
    meaning: any character but a line terminator.
    """
    return as_col(text).rlike(r"\A(?:" + pattern + r")\z")


def lower_initial(text) -> Column:
    """The first character, lower-cased."""
    return F.lower(F.substring(as_col(text), 1, 1))


def keyed_hash_threshold(percent: float) -> Decimal:
    """Smallest integer T with ``h < T  <=>  h / 2**64 < percent / 100``."""
    bound = Fraction(str(percent)) / 100 * (1 << 64)
    return Decimal(max(0, math.ceil(bound)))


def keyed_hash_unit(text, seed) -> Column:
    """First 8 bytes of MD5(seed ':' text) as an unsigned 64-bit integer.

    Depends only on the seed and the text, never on partitioning, so every
    copy of a line gets the same value.  The result is a decimal(20,0).
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_col(text)))
    return F.conv(F.substring(digest, 1, 16), 16, 10).cast("decimal(20,0)")
