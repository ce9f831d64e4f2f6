"""Sorts, top-k, first-per-group and random permutation.

Global orders use range partitioning (sampled split points), so a sort
never funnels through one task; top-k keeps k rows per partition and
merges them; per-group "first row" uses a window that Spark limits to one
row per group before the shuffle where it can.  Jobs with a fixed number of
output folders carry an ``output`` column rather than using that many
tasks, so the task count follows the data; a random permutation deals rows out
by ranges of its uniform random key and needs no sampled split points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions import as_col
from tallyloom.session import estimated_bytes

TASK_BYTES = 128 << 20


def hash_output(keys: list, n: int) -> Column:
    """Output number 0..n-1 of a key: a hash of the key columns modulo n."""
    return F.pmod(F.xxhash64(*[as_col(k) for k in keys]), F.lit(n)).cast("int")


def sort_partitioned(df: DataFrame, keys: list, n: int, spread: Column | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Spread records over ``n`` outputs by a hash of ``keys``, each output
    in key order; adds the ``output`` column.

    Equal keys share an output, and there is no order across outputs.  The
    number of tasks is independent of ``n``: rows are range-partitioned on
    (output, keys[, spread]) over ``partitions`` tasks (Spark's choice when
    None), so an output spans one or more consecutive partitions whose
    concatenation is sorted, and ``spread`` lets a very common key be split
    over tasks while staying in its output.
    """
    cols = [as_col(k) for k in keys]
    out = df.withColumn("output", hash_output(keys, n))
    range_cols = [F.col("output"), *cols] + ([spread] if spread is not None else [])
    ranged = (out.repartitionByRange(partitions, *range_cols) if partitions
              else out.repartitionByRange(*range_cols))
    return ranged.sortWithinPartitions("output", *cols)


def sort_total(df: DataFrame, keys: list, n: int | None = None,
               spread: Column | None = None) -> DataFrame:
    """One global order over ``n`` range partitions (Spark's choice when None).

    Every key in partition i is <= every key in partition i+1 and each
    partition is sorted.  ``spread`` is an extra range key with no meaning
    for the order (for example a row position) so that many copies of one
    key can still be split over partitions.
    """
    cols = [as_col(k) for k in keys]
    range_cols = cols + ([spread] if spread is not None else [])
    ranged = df.repartitionByRange(n, *range_cols) if n else df.repartitionByRange(*range_cols)
    return ranged.sortWithinPartitions(*cols)


def sort_total_outputs(df: DataFrame, keys: list, outputs: int, partitions: int,
                       spread: Column | None = None) -> DataFrame:
    """A global order over ``partitions`` range partitions grouped into
    ``outputs`` consecutive outputs; adds the ``output`` column.

    Partition i belongs to output ``floor(i * outputs / partitions)``, so
    every key of output j is <= every key of output j+1, and an output's
    partitions, read in order, are sorted.  ``partitions`` sets the task
    count and may be far larger than ``outputs``.
    """
    cols = [as_col(k) for k in keys]
    range_cols = cols + ([spread] if spread is not None else [])
    parts = max(partitions, outputs)
    ranged = df.repartitionByRange(parts, *range_cols)
    output = F.floor(F.spark_partition_id() * F.lit(outputs) / F.lit(parts)).cast("int")
    return ranged.withColumn("output", output).sortWithinPartitions("output", *cols)


def secondary_sort(df: DataFrame, group_keys: list, order_by: list,
                   spread: Column | None = None, n: int | None = None) -> DataFrame:
    """Keep each group's rows together and ordered by ``order_by``.

    Rows are range-partitioned on (group keys, order keys[, spread]) and
    sorted within partitions: a group's rows are contiguous and in order
    across consecutive partitions, and a very large group is spread over
    several partitions instead of one task.  ``spread`` is an extra key
    with no meaning for the order that lets rows with equal sort keys be
    split too.  Without ``n`` Spark picks the partition count.
    """
    keys = [as_col(k) for k in group_keys] + [as_col(o) for o in order_by]
    range_keys = keys + ([spread] if spread is not None else [])
    ranged = df.repartitionByRange(n, *range_keys) if n else df.repartitionByRange(*range_keys)
    return ranged.sortWithinPartitions(*keys)


def first_per_group(df: DataFrame, keys: list, order_by: list) -> DataFrame:
    """The first row of each group in the given order (ties: any one row).

    ``row_number() == 1`` over a partitioned window; Spark plans a
    per-partition group limit before the shuffle, so each task sends at
    most one row per group.
    """
    w = Window.partitionBy(*[as_col(k) for k in keys]).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def top_k(df: DataFrame, k: int, keys: list) -> DataFrame:
    """The first ``k`` rows in ascending order of ``keys``, with ``rank`` 1..k.

    ``keys`` are ascending sort expressions; negate a number to sort it
    descending.  ``orderBy(...).limit(k)`` is planned as a top-k on every
    partition and a merge of at most k rows per partition, never a full
    sort.  The k survivors are then numbered by sorting them as one
    k-element array, which is bounded by k, so no window without a
    partition and no join is needed.  Ties on all keys are broken by the
    row's own values, so the ranks repeat from run to run.
    """
    key = F.struct(*[as_col(c).alias(f"k{i}") for i, c in enumerate(keys)])
    row = F.struct(*[F.col(c) for c in df.columns])
    top = df.select(key.alias("__key"), row.alias("__row")).orderBy("__key", "__row").limit(k)
    ordered = top.agg(F.array_sort(F.collect_list(F.struct("__key", "__row"))).alias("__top"))
    return ordered.select(F.posexplode("__top").alias("__pos", "__item")).select(
        (F.col("__pos") + 1).cast("int").alias("rank"), "__item.__row.*")


def top_k_distinct(df: DataFrame, score: str, k: int, pick: list) -> DataFrame:
    """One row for each of the ``k`` highest distinct ``score`` values.

    Rows sharing a score collapse to the one greatest by ``pick``.  The highest
    scores are found first, from the scores alone; only rows that have one of
    these ``k`` are then read whole and compared.  Adds ``rank`` 1..k, 1 for the
    highest score.
    """
    scored = df.where(F.col(score).isNotNull())
    highest = scored.select(F.col(score).alias("__score")).distinct().orderBy(F.desc("__score")).limit(k)
    row = F.struct(*[F.col(c) for c in df.columns if c != score])
    best = (scored.join(F.broadcast(highest), F.col(score) == F.col("__score"), "left_semi")
            .groupBy(score).agg(F.max_by(row, F.struct(*[as_col(p) for p in pick])).alias("__r"))
            .select(score, "__r.*"))
    return top_k(best, k, [-F.col(score)])


def shuffle_rows(df: DataFrame, seed: int = 0, outputs: int | None = None,
                 partitions: int | None = None) -> DataFrame:
    """A random permutation of all rows.

    Each row draws a seeded random key between 0 and 1.  Tasks take equal ranges
    of it and sort by it, so copies of one row spread over all of them and no
    pass over the input is needed to balance them.  With ``outputs`` an ``output``
    column 0..outputs-1 takes equal ranges too, and every task serves one output:
    a partitioned write makes one file per task.  The number of tasks follows the
    size of the input (about ``TASK_BYTES`` each) unless ``partitions`` gives it,
    and is rounded up to a multiple of ``outputs``.  The same seed and input
    layout repeat the permutation.
    """
    share = outputs or 1
    tasks = share * math.ceil((partitions or estimated_bytes(df) / TASK_BYTES or 1) / share)
    keyed = df.withColumn("__shuffle_key", F.rand(seed))
    task = F.floor(F.col("__shuffle_key") * tasks).cast("int")
    dealt = keyed.repartitionById(tasks, task).sortWithinPartitions("__shuffle_key")
    if outputs:
        dealt = dealt.withColumn("output", (F.floor(F.col("__shuffle_key") * tasks) / (tasks // outputs)).cast("int"))
    return dealt.drop("__shuffle_key")
