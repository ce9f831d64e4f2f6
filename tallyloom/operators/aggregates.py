"""Aggregations: counts, maxima, distinct values, monthly profiles, sketches.

All of them are hash aggregates with a partial (map-side) stage, so a hot
key is reduced on every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyloom.functions import as_col
from tallyloom.functions.text import lower_initial, tokens


def tokenize(df: DataFrame, col="line", out="token") -> DataFrame:
    """One row per token occurrence (see :data:`tallyloom.functions.text.TOKEN`)."""
    return df.select(F.explode(tokens(col)).alias(out))


def word_count(df: DataFrame, col="line") -> DataFrame:
    """Occurrences of every case-sensitive token: ``word, count``."""
    return tokenize(df, col, "word").groupBy("word").agg(F.count("*").alias("count"))


# Output bucket of a kept initial: m, n, o, p go to 0-3, q to 4.
INITIAL_BUCKETS = (("m", 0), ("n", 1), ("o", 2), ("p", 3), ("q", 4))


def filter_initials(df: DataFrame, col="word", letters=("m", "n", "o", "p", "q")) -> DataFrame:
    """Rows whose value starts with one of ``letters``, ignoring case."""
    return df.where(lower_initial(col).isin(list(letters)))


def word_count_by_initial(df: DataFrame, col="line",
                          buckets=INITIAL_BUCKETS) -> DataFrame:
    """Word counts for words whose lower-cased initial is listed, with the
    output bucket of that initial: ``word, count, bucket``.

    The initial filter runs before the aggregate, so unwanted words are
    never shuffled.
    """
    initial = lower_initial("word")
    bucket = None
    for letter, number in buckets:
        bucket = (F.when(initial == letter, F.lit(number)) if bucket is None
                  else bucket.when(initial == letter, F.lit(number)))
    words = filter_initials(tokenize(df, col, "word"), "word", [b[0] for b in buckets])
    return (words.groupBy("word").agg(F.count("*").alias("count"))
            .withColumn("bucket", bucket.cast("int")))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with ``count`` and ``rank``; ties go to
    the word that is smaller by code points."""
    from tallyloom.operators.ordering import top_k
    ranked = top_k(counts.select("word", "count"), k, [-F.col("count"), F.col("word")])
    return ranked.select("word", "count", "rank")


def max_by_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """The largest ``value`` per ``key``."""
    return df.groupBy(key).agg(F.max(value).alias(out))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct non-null values of one column."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def approx_distinct(df: DataFrame, col: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null values, as a double.

    The sketch has a fixed size set by ``rsd`` (relative standard
    deviation), so the estimate costs one pass and a tiny merge whatever
    the number of values.
    """
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))


def count_by(df: DataFrame, key: str, out: str) -> DataFrame:
    """Rows per value of ``key``."""
    return df.groupBy(key).agg(F.count("*").alias(out))


def heavy_hitters(counts: DataFrame, share: float, word="word", count="count") -> DataFrame:
    """Words whose count is at least ``share`` of all occurrences.

    The total is a scalar subquery over the same counts, evaluated once as
    its own small job; no cross join and no driver round trip of the rows.
    """
    total = counts.select(F.sum(count)).scalar()
    return counts.where(F.col(count) >= F.lit(share) * total).select(word, count)


# ---------------------------------------------------------------------------
# Flight delay aggregates
# ---------------------------------------------------------------------------

def round_half_up(x) -> Column:
    """Round to the nearest integer with halves going up (-2.5 gives -2)."""
    return F.floor(as_col(x) + F.lit(0.5))


def monthly_average(valid: DataFrame, key="airline_id", value="arr_delay_minutes") -> DataFrame:
    """Rounded mean of ``value`` per (key, month) for months 1 to 12.

    The mean is carried as (sum, count) through the partial aggregate.
    Output: key, month, avg_delay (int).
    """
    return (valid.where(F.col("month").between(1, 12))
            .groupBy(key, "month")
            .agg(round_half_up(F.avg(value)).cast("int").alias("avg_delay")))


def monthly_profile(monthly: DataFrame, key="airline_id") -> DataFrame:
    """Twelve ordered (month, avg_delay) entries per key, 0 for absent months.

    Per key at most twelve rows are gathered, so the collect is bounded.
    Output: key, months array<struct<month:int, avg_delay:int>>.
    """
    by_month = monthly.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("month", "avg_delay"))).alias("m"))
    months = F.transform(
        F.sequence(F.lit(1), F.lit(12)),
        lambda mo: F.struct(mo.cast("int").alias("month"),
                            F.coalesce(F.col("m")[mo], F.lit(0)).cast("int").alias("avg_delay")))
    return by_month.select(key, months.alias("months"))


def profile_text(months="months") -> Column:
    """'(1, v1), (2, v2), ... (12, v12), ' from an ordered profile array."""
    entries = F.transform(as_col(months), lambda e: F.format_string(
        "(%d, %d), ", e["month"], e["avg_delay"]))
    return F.array_join(entries, "")


def monthly_wide(monthly: DataFrame, key="airline_id") -> DataFrame:
    """One column per month, m01..m12, 0 where a month has no value.

    The month list is explicit, so the pivot needs no extra pass to find
    the distinct months.
    """
    months = list(range(1, 13))
    wide = monthly.groupBy(key).pivot("month", months).agg(F.first("avg_delay"))
    return wide.select(key, *[F.coalesce(F.col(str(m)), F.lit(0)).cast("int").alias(f"m{m:02d}")
                              for m in months])


def itinerary_summary(pairs: DataFrame, mode: str = "exact",
                      total="total_delay") -> DataFrame:
    """One row over connection pairs: pairs, delay_sum, average_delay.

    * ``exact``: sum and mean of the non-null totals as doubles (null when
      there are none);
    * ``truncated``: each total cut toward zero to an integer, then summed;
      the mean is that sum / pairs as a double;
    * ``integer``: as truncated, with the mean by integer division
      truncated toward zero.
    With no pairs the row is (0, null, null).
    """
    t = F.col(total)
    if mode == "exact":
        return pairs.agg(F.count("*").alias("pairs"), F.sum(t).cast("double").alias("delay_sum"),
                         F.avg(t).cast("double").alias("average_delay"))
    cut = t.cast("long")  # casting a double to long truncates toward zero
    agg = pairs.agg(F.count("*").alias("pairs"), F.sum(cut).alias("delay_sum"))
    if mode == "truncated":
        avg = F.try_divide(F.col("delay_sum").cast("double"), F.col("pairs"))
        return agg.select("pairs", F.col("delay_sum").cast("long").alias("delay_sum"),
                          F.when(F.col("pairs") > 0, avg).cast("double").alias("average_delay"))
    if mode == "integer":
        quotient = F.expr("delay_sum div nullif(pairs, 0)")
        return agg.select("pairs", F.col("delay_sum").cast("long").alias("delay_sum"),
                          quotient.cast("long").alias("average_delay"))
    raise ValueError("mode must be exact, truncated or integer")


def truncated_summary(totals: DataFrame, mode: str = "truncated") -> DataFrame:
    """(pairs, delay_sum) totals to the truncated or integer summary row:
    ``truncated`` adds average_delay = delay_sum / pairs as a double,
    ``integer`` divides as integers truncating toward zero; both null when
    there are no pairs."""
    if mode == "truncated":
        avg = F.when(F.col("pairs") > 0,
                     F.try_divide(F.col("delay_sum").cast("double"), F.col("pairs")))
        return totals.select("pairs", "delay_sum", avg.cast("double").alias("average_delay"))
    if mode == "integer":
        return totals.select("pairs", "delay_sum",
                             F.expr("delay_sum div nullif(pairs, 0)").cast("long")
                             .alias("average_delay"))
    raise ValueError("mode must be truncated or integer")


def observe_totals(df: DataFrame, name: str, **metrics: Column):
    """Attach named totals computed in the same pass as the write of ``df``.

    Returns (observed DataFrame, Observation); read ``observation.get``
    after the first action on the returned frame.
    """
    observation = Observation(name)
    return df.observe(observation, *[expr.alias(key) for key, expr in metrics.items()]), observation
