"""Hot keys: a key holding a third of the rows is split over tasks."""

from __future__ import annotations

import contextlib

from pyspark.sql import functions as F

from comparing import plan_text
from tallyloom.operators.joins import equi_join

SMALL_SKEW_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def session_conf(spark, settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def hot_table(spark, n, name):
    # a third of the rows share key 0
    key = F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id"))
    return spark.range(n).select(key.alias(f"{name}_key"), F.col("id").alias(f"{name}_row"))


def test_outer_join_hot_key_is_split(spark):
    with session_conf(spark, SMALL_SKEW_LIMITS):
        users = hot_table(spark, 300, "u").where("u_key <> 0 or u_row < 6")
        comments = hot_table(spark, 6000, "c")
        joined = equi_join(users, comments, "u_key", "c_key", "left")
        rows = joined.count()
        joined.collect()
        plan = plan_text(joined)
    hot_users = [i for i in range(300) if i % 3 == 0 and i < 6]
    other_users = [i for i in range(300) if i % 3]
    assert rows == len(hot_users) * 2000 + len(other_users)
    assert "skew=true" in plan.replace(" ", "").lower() or "isSkew=true" in plan
