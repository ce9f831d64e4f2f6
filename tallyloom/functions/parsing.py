"""Lenient text-to-type parsing as column expressions.

Every parser returns null for an empty or unparsable field instead of
failing the task, so one bad record never stops a job; the callers decide
whether such rows are dropped, kept or quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions import as_col

# The cast to double also takes NaN, Infinity, 5d, 5f and 0x1p3.  Each of these
# has one of the letters here, and no decimal number has.
NOT_DECIMAL = "dDfFnNxX"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# yyyy-MM-ddTHH:mm:ss with an optional fraction of a second.
ISO_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def parse_int(col) -> Column:
    """Decimal integer text to int; leading zeros allowed ('0030' is 30)."""
    return as_col(col).try_cast("int")


def parse_long(col) -> Column:
    """Decimal integer text to long; leading zeros allowed."""
    return as_col(col).try_cast("long")


def parse_double(col) -> Column:
    """Decimal number text to double; null for any other text, ``NaN`` and
    ``Infinity`` included, and for numbers beyond the type's range."""
    c = as_col(col)
    text, value = c.cast("string"), c.try_cast("double")
    return F.when((F.abs(value) < float("inf")) & (F.translate(text, NOT_DECIMAL, "") == text), value)


def parse_truncated_int(col) -> Column:
    """Number text cut to its integer part: '1.00' and '1' are 1, '1.9' is 1."""
    return parse_double(col).try_cast("int")


def parse_iso_date(col) -> Column:
    """'yyyy-MM-dd' text to a date; other forms and impossible days are null."""
    c = as_col(col)
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))


def parse_iso_timestamp(col) -> Column:
    """'yyyy-MM-ddTHH:mm:ss[.fff]' text, read as a UTC instant.

    The trailing 'Z' pins the zone, so the result does not depend on the
    session time zone.  A fraction may have any number of digits and is cut
    to microseconds.  Other forms (a space instead of 'T', a bare date) are
    null.
    """
    c = as_col(col)
    micros = F.regexp_replace(c, r"(\.[0-9]{6})[0-9]+$", "$1")
    return F.when(c.rlike(ISO_TIMESTAMP_TEXT),
                  F.concat(micros, F.lit("Z")).try_cast("timestamp"))
