"""Counting pairs of rows that follow each other, without forming the pairs.

Flights of one day and airport pair up in numbers that grow with the square of
the flights.  Their count does not need them: running counts in time order tell
how many rows of one side come before each row of the other.

A second condition on another time is met by splitting the first one.  Between
two whole numbers a < b lies exactly one m with a < m <= b that ends in more
binary zeros than the others.  So each row of the first side goes to every m that
it may be below, each row of the second side to every m that it may have reached,
and exactly the pairs in order meet, each at exactly one m.  There, running counts
settle the other time.

All pairs that are in order by the first time thus meet, so their number is known
there too, without another pass.

The splitting makes about six rows of one for times of day, so it waits until the
rows of a key are together: rows travel once, before they multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows after splitting that one task sorts, small enough to stay in memory.
ROWS_PER_TASK = 2_000_000


def _meeting_points(value: Column, wanted: Column, bits: int) -> Column:
    """For every bit of ``value`` that equals ``wanted``, the number with that
    bit set, the same bits above it and zeros below; null for other bits."""
    points = []
    for place in range(bits):
        rest = F.shiftright(value, place)
        points.append(F.when(rest.bitwiseAND(F.lit(1)) == wanted, F.shiftleft(rest.bitwiseOR(F.lit(1)), place)))
    return F.array(*points)


def ordered_pair_counts(first: DataFrame, second: DataFrame, keys: list[str], times: list[str],
                        apart: str | None = None, by_first_time: str | None = None,
                        sum_by: list[Column] | None = None) -> DataFrame:
    """For each value of ``keys``, the number of ``pairs`` of a row of ``first``
    and one of ``second`` in which every one of the ``times`` is smaller in the first.

    Both sides have the columns ``keys``, ``times`` (one or two, whole numbers)
    and ``n``, which says how many rows a row stands for.  With ``apart``, a
    column of both sides, pairs that are equal in it do not count.  Null keys are
    equal to each other, null times come before nothing.  Keys without pairs have
    no row.  One task counts a key, from one row per distinct times and ``apart``.

    With two times, ``by_first_time`` names a further column: the pairs in order
    by the first time, whatever the second.  Keys with such pairs then have a row.
    ``sum_by``, expressions over ``keys``, gives sums over several keys instead.
    """
    columns = [*keys, *([apart] if apart else []), *times]
    needed = times[:1] if by_first_time else times
    # Rows of the second side have a negative ``n``.
    sides = (first.select(*columns, "n").unionByName(second.select(*columns, (-F.col("n")).alias("n")))
             .where(" and ".join(f"{time} is not null" for time in needed)))
    low, high, rows = sides.agg(F.min(times[0]), F.max(times[0]), F.count("*")).first()
    bits = max(1, ((high or 0) - (low or 0)).bit_length()) if len(times) == 2 else 1
    tasks = max(int(sides.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows * bits // ROWS_PER_TASK)
    together = sides.repartition(tasks, *keys).groupBy(*columns, (F.col("n") > 0).alias("__first")).agg(F.sum("n").alias("n"))
    if len(times) == 2:
        points = _meeting_points(F.col(times[0]).cast("long") - F.lit(low or 0), 1 - F.col("__first").cast("int"), bits)

    def counts(groups: list[str], sign: int) -> DataFrame:
        """For each row of the second side, ``sign`` times its pairs within each of the ``groups``."""
        split = together
        if len(times) == 2:
            split, groups = together.withColumn("__point", F.explode(points)).where("__point is not null"), [*groups, "__point"]
        # At equal times the second side comes first, as the order is strict.
        before = Window.partitionBy(*groups).orderBy(times[-1], "n").rowsBetween(Window.unboundedPreceding, -1)
        met = {"pairs": F.sum(F.when((F.col("n") > 0) & F.col(times[-1]).isNotNull(), F.col("n"))).over(before)}
        if by_first_time:
            met[by_first_time] = F.sum(F.when(F.col("n") > 0, F.col("n"))).over(
                before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        return (split.select(*groups, times[-1], "n").withColumns({f"__{name}": firsts for name, firsts in met.items()})
                .where("n < 0").select(*keys, *[(-sign * F.col("n") * F.col(f"__{name}")).alias(name) for name in met]))

    found = counts(keys, 1)
    if apart:
        # All pairs are counted, then those that are equal in ``apart`` are taken off.  Both counts read one shuffle.
        found = found.unionByName(counts([*keys, apart], -1))
    return (found.groupBy(*(sum_by or keys)).agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in found.columns[len(keys):]])
            .where(F.col(by_first_time or "pairs") > 0))
