"""Authority in a weighted graph: nodes pass their own on along their edges.

With damping d, the authority of all nodes solves

    a(u) = (1 - d) / N + d * (S / N + sum over edges v -> u of a(v) * share(v, u))

where S is the authority of nodes without outgoing edges.  What every node gets
whatever its edges is the same for all, so a is in proportion to the solution of

    x(u) = 1 + d * sum over edges v -> u of x(v) * share(v, u)

which needs no sums over the graph.  x is built up round by round: the first
round gives every node 1, and each one passes on what the last one brought.  What
is passed on shrinks by d at least, and nodes that got nothing drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import materialized

MOST_ROUNDS = 500


def authority(edges: DataFrame, source: str, target: str, weight: str, damping: float = 0.85,
              tolerance: float = 1e-4) -> DataFrame:
    """``(node, received, authority)`` for every end of an edge.

    ``received`` is the weight of a node's incoming edges.  Authorities are
    positive and sum to 1.  Rounds stop when all that later ones could still
    bring is at most ``tolerance`` of what any node has.  Every round is stored,
    so a lost executor repeats no earlier one.  Edges repeated between two nodes
    add up; those with a null end are left out.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark = edges.sparkSession
    edges = materialized(spark, edges.where(F.col(source).isNotNull() & F.col(target).isNotNull())
                         .groupBy(F.col(source).alias("source"), F.col(target).alias("target"))
                         .agg(F.sum(weight).alias("weight")))
    given = edges.groupBy(F.col("source").alias("giver")).agg(F.sum("weight").alias("given"))
    shares = materialized(spark, edges.join(given, F.col("source") == F.col("giver")).select(
        "source", "target", (F.col("weight") / F.col("given")).alias("share")))
    nodes = edges.select(F.col("target").alias("node"), F.col("weight").alias("received")).union(
        edges.select("source", F.lit(0))).groupBy("node").agg(F.sum("received").alias("received"))
    state = materialized(spark, nodes.select("node", "received", F.lit(1.0).alias("total"), F.lit(1.0).alias("fresh")))
    for _ in range(MOST_ROUNDS):
        passed = (state.where("fresh > 0").join(shares, F.col("node") == F.col("source")).groupBy("target")
                  .agg((F.sum(F.col("fresh") * F.col("share")) * damping).alias("passed")))
        fresh = F.coalesce("passed", F.lit(0.0))
        state = materialized(spark, state.join(passed, F.col("node") == F.col("target"), "left").select(
            "node", "received", (F.col("total") + fresh).alias("total"), fresh.alias("fresh")))
        # If no node gained more than a share r of its total, the next round brings at most r again.
        gained = state.agg(F.max(F.col("fresh") / F.col("total"))).first()[0] or 0.0
        if gained * damping / (1 - damping) <= tolerance:
            break
    else:
        raise RuntimeError(f"authority did not settle in {MOST_ROUNDS} rounds")
    whole = state.agg(F.sum("total")).first()[0] or 1.0
    return state.select("node", "received", (F.col("total") / whole).alias("authority"))
