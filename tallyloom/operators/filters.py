"""Row filters: month ranges, completed flights, routes, grep, sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import as_col
from tallyloom.functions.text import keyed_hash_threshold, keyed_hash_unit, whole_match
from tallyloom.sources.flights import is_completed


def filter_month_range(df: DataFrame, start: tuple[int, int], end: tuple[int, int],
                       year="year", month="month") -> DataFrame:
    """Rows whose (year, month) lies in ``start..end`` inclusive.

    The range may cross years.  The plain year bounds are stated as well so
    that a table partitioned or sorted by year is pruned at the scan.
    """
    return df.where(as_col(year).between(start[0], end[0]) & in_month_range(year, month, start, end))


def in_month_range(year, month, start: tuple[int, int], end: tuple[int, int]) -> Column:
    """Whether (year, month) lies in ``start..end``; any two integers compare,
    however large."""
    at = F.struct(as_col(year).cast("int").alias("y"), as_col(month).cast("int").alias("m"))
    first, last = (F.struct(F.lit(y).alias("y"), F.lit(m).alias("m")) for y, m in (start, end))
    known = as_col(year).isNotNull() & as_col(month).isNotNull()
    return known & (at >= first) & (at <= last)


def filter_completed(df: DataFrame) -> DataFrame:
    """Flights that were neither cancelled nor diverted."""
    return df.where(is_completed())


def filter_route(df: DataFrame, origin: str | None, dest: str | None,
                 fold_case: bool = False) -> DataFrame:
    """Flights that leave ``origin`` or reach ``dest``, with side markers."""
    o = F.upper("origin") if fold_case else F.col("origin")
    d = F.upper("dest") if fold_case else F.col("dest")
    from_origin = (o == origin) if origin is not None else F.lit(False)
    to_dest = (d == dest) if dest is not None else F.lit(False)
    return (df.where(from_origin | to_dest)
            .withColumn("from_origin", from_origin)
            .withColumn("to_dest", to_dest))


def filter_valid_readings(df: DataFrame, missing: int = 9999,
                          codes=("0", "1", "4", "5", "9"),
                          temperature="air_temperature", quality="quality") -> DataFrame:
    """Weather readings with a present temperature and a trusted quality code."""
    t = as_col(temperature)
    return df.where((t != missing) & as_col(quality).isin(list(codes)))


def grep(df: DataFrame, pattern: str, col="line") -> DataFrame:
    """Rows whose whole value matches ``pattern`` (not a substring search)."""
    return df.where(whole_match(col, pattern))


def sample_percent(df: DataFrame, percent: float, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``percent / 100``.

    ``percent`` is a percentage: 0.5 keeps about half a percent.  With a
    seed the sample repeats on the same input and layout.
    """
    fraction = max(0.0, min(1.0, percent / 100.0))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_keyed(df: DataFrame, percent: float, seed, col="line") -> DataFrame:
    """Keep rows whose keyed MD5 hash falls below ``percent``.

    The choice depends only on the seed and the value, never on
    partitioning, so reruns and other layouts keep the same rows and every
    copy of a value is kept or dropped together.
    """
    threshold = keyed_hash_threshold(percent)
    return df.where(keyed_hash_unit(col, seed) < F.lit(threshold).cast("decimal(38,0)"))
