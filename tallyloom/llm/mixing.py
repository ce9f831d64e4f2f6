"""A training mixture with set shares of domains, languages and sources.

Weights run down a tree: the total budget is shared among the domains, each
domain's part among its languages, and so on to the leaves.  A node that cannot
fill its part, even when repeated as often as allowed, leaves the rest to its
siblings by weight; only what all of them together cannot fill goes to their
parent's siblings.  Each leaf then gives whole epochs of its documents and, from
one more epoch in seeded order, the longest run that fits its budget.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import materialized

BUCKET_BITS = 12               # an epoch's order is first summed in 2 ** 12 slices
SMALL_TABLE_ROWS = 50_000      # a table of leaves up to this size is sent to every task


def token_estimate(text: str = "text") -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def _equal(names: list[str], prefix: str) -> Column:
    """Each named column equals its prefixed counterpart, nulls included."""
    return reduce(and_, [F.col(name).eqNullSafe(F.col(prefix + name)) for name in names])


def _prefixed(table: DataFrame, names: list[str], prefix: str) -> DataFrame:
    return table.withColumnsRenamed({name: prefix + name for name in names})


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
                 budget: int, max_epochs: float) -> DataFrame:
    """``leaves(*levels, tokens)`` with the ``budget`` of each.

    ``weights`` gives, per level, the weight of a value; others weigh 1.
    """
    def weight_of(level: str) -> Column:
        weight = F.lit(1.0)
        for value, number in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, F.lit(float(number))).otherwise(weight)
        return weight

    # A leaf below a node of weight 0 offers no room to the nodes above it.
    wanted = reduce(and_, [weight_of(level) > 0 for level in levels])
    shared = leaves.select(*levels, "tokens", F.when(wanted, F.col("tokens")).otherwise(0).alias("usable"),
                           F.lit(float(budget)).alias("budget"))
    for depth, level in enumerate(levels):
        parent, node = levels[:depth], levels[:depth + 1]
        nodes = (shared.groupBy(*node).agg((F.sum("usable") * F.lit(float(max_epochs))).alias("room"), F.first("budget").alias("whole"))
                 .withColumn("weight", weight_of(level)))
        siblings = Window.partitionBy(*parent, F.lit(0))
        # Nodes that fill up first come first; what they leave is shared by the rest.
        fullest = siblings.orderBy(F.col("room") / F.greatest("weight", F.lit(1e-12)), level)
        earlier = fullest.rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("whole") - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
        heavier = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
        nodes = (nodes.withColumn("left", left).withColumn("rest", heavier)
                 .withColumn("order", F.row_number().over(fullest)))
        full = (F.col("weight") > 0) & (F.col("room") * F.col("rest") <= F.col("left") * F.col("weight"))
        nodes = nodes.withColumn("full", full)
        # The first node that does not fill up sets what the others get per weight.
        first = F.min(F.when((F.col("weight") > 0) & ~F.col("full"), F.struct("order", F.try_divide("left", "rest").alias("each")))).over(siblings)
        nodes = nodes.withColumn("each", first["each"]).select(
            *node, F.when(F.col("full"), F.col("room"))
            .otherwise(F.coalesce(F.col("weight") * F.col("each"), F.lit(0.0))).alias("part"))
        shared = (shared.join(_prefixed(nodes, node, "node_"), _equal(node, "node_"))
                  .select(*levels, "tokens", "usable", F.col("part").alias("budget")))
    return shared.drop("usable")


def mixed_epochs(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: int,
                 max_epochs: float = 4.0, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that make up the mixture, with their ``epoch``.

    A row comes once for each epoch, from 1, that uses it.  The budget counts
    words.  Rows without words are taken with the epoch's run they fall in and
    cost nothing.  A null in a level is a value of its own.  Exactly repeated
    rows are taken together.  A column already named ``epoch`` is replaced.
    """
    spark = docs.sparkSession
    spread = F.xxhash64(F.col(doc_id), F.col(text))
    rows = materialized(spark, docs.select(*levels, spread.alias("spread"), token_estimate(text).alias("tokens")))
    leaves = rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    leaves = leaf_budgets(leaves, levels, weights, budget, max_epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0)
    leaves = materialized(spark, _prefixed(
        leaves.withColumn("epochs", whole.cast("int"))
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
        .select(*levels, "epochs", "rest"), levels, "leaf_"))
    few = leaves.count() <= SMALL_TABLE_ROWS
    sent = F.broadcast if few else (lambda table: table)

    place = F.xxhash64("spread", "epochs", F.lit(seed))
    placed = rows.join(sent(leaves), _equal(levels, "leaf_")).select(
        *levels, "rest", "tokens", place.alias("place"), F.shiftright(place, 64 - BUCKET_BITS).alias("slice"))
    slices = placed.groupBy(*levels, "rest", "slice").agg(F.sum("tokens").alias("size")).withColumn(
        "reached", F.sum("size").over(Window.partitionBy(*levels).orderBy("slice")))
    # Only the first slice that does not fit whole is summed document by document.
    before = F.col("rest") - F.col("reached") + F.col("size")
    cuts = (slices.where("reached > rest").groupBy(*levels)
            .agg(F.min(F.struct("slice", before.alias("left"))).alias("cut")).select(*levels, "cut.*"))
    names = [*levels, "slice"]
    stops = (placed.join(sent(_prefixed(cuts, names, "cut_")), _equal(names, "cut_"))
             .groupBy(*levels, "left", "place").agg(F.sum("tokens").alias("size"))
             .withColumn("reached", F.sum("size").over(Window.partitionBy(*levels).orderBy("place")))
             .where("reached > left").groupBy(*[F.col(name).alias("leaf_" + name) for name in levels])
             .agg(F.min("place").alias("stop")))
    keys = ["leaf_" + name for name in levels]
    plan = materialized(spark, leaves.join(_prefixed(stops, keys, "stop_"), _equal(keys, "stop_"), "left").select(
        *keys, F.col("epochs").alias("leaf_epochs"), F.col("stop").alias("leaf_stop")))
    in_run = F.col("leaf_stop").isNull() | (F.xxhash64(spread, F.col("leaf_epochs"), F.lit(seed)) < F.col("leaf_stop"))
    times = F.col("leaf_epochs") + F.when(in_run, 1).otherwise(0)
    return (docs.drop("epoch").join(sent(plan), _equal(levels, "leaf_")).withColumn("leaf_times", times)
            .where("leaf_times > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), "leaf_times")))
            .drop(*keys, "leaf_epochs", "leaf_stop", "leaf_times"))
