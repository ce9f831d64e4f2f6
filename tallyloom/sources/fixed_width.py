"""Fixed-width text records sliced into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weather record layout: field name, 0-based first character, length, type.
# The year is the first four characters of the observation date; the air
# temperature is a sign and four digits in tenths of a degree.
WEATHER_FIELDS = (
    ("station", 4, 6, "string"),
    ("wban", 10, 5, "string"),
    ("observation_date", 15, 8, "yyyyMMdd"),
    ("year", 15, 4, "int"),
    ("air_temperature", 87, 5, "int"),
    ("quality", 92, 1, "string"),
)
WEATHER_MIN_LENGTH = 93
WEATHER_MISSING = 9999
WEATHER_GOOD_QUALITY = ("0", "1", "4", "5", "9")


def _slice(line: Column, start: int, length: int) -> Column:
    return F.substring(line, start + 1, length)


def _typed(text: Column, kind: str) -> Column:
    if kind == "int":
        return text.try_cast("int")
    if kind == "yyyyMMdd":
        iso = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2),
                          F.substring(text, 7, 2))
        return F.when(text.rlike("^[0-9]{8}$"), iso.try_cast("date"))
    return text


def read_fixed_width(df: DataFrame, fields, line: str = "line", min_length: int = 0,
                     required=(), on_error: str = "fail", keep=()) -> DataFrame:
    """Slice each line into typed columns (plus the ``keep`` columns).

    A line is bad when it is shorter than ``min_length`` or one of the
    ``required`` fields does not parse.  ``on_error`` decides what happens
    to bad lines: "fail" stops the job with an error quoting the line,
    "skip" drops them, "null" keeps them with null fields.
    """
    c = F.col(line)
    cols = {name: _typed(_slice(c, start, length), kind) for name, start, length, kind in fields}
    bad = F.length(c) < min_length
    for name in required:
        bad = bad | cols[name].isNull()
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("bad fixed-width record: "), c))
        out = [F.when(bad, failure).otherwise(expr).alias(name) for name, expr in cols.items()]
        return df.select(*out, *keep)
    if on_error == "skip":
        return df.where(~bad).select(*[expr.alias(name) for name, expr in cols.items()], *keep)
    if on_error == "null":
        return df.select(*[F.when(~bad, expr).alias(name) for name, expr in cols.items()], *keep)
    raise ValueError("on_error must be fail, skip or null")


def weather_readings(lines: DataFrame, on_error: str = "fail", keep=()) -> DataFrame:
    """Typed weather readings from a ``line`` column: station, wban,
    observation_date, year, air_temperature (9999 kept) and quality.
    Bad lines fail the job by default."""
    return read_fixed_width(lines, WEATHER_FIELDS, "line", WEATHER_MIN_LENGTH,
                            required=("year", "air_temperature"), on_error=on_error, keep=keep)
