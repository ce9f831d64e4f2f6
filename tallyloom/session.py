"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time; skew-join handling splits hot
# join partitions; UTC keeps timestamp parsing independent of the host.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tallyloom",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings.

    On a cluster leave ``master`` unset so the launcher decides.  Size
    ``shuffle_partitions`` to the data: about one partition per 128-256 MB
    of shuffled data; adaptive execution coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or set
    with ``SparkContext.setCheckpointDir``); every executor can reach it,
    so written tables and streaming checkpoints survive the loss of any
    executor.  Only a local-mode session without that setting gets a fresh
    folder of its own under the machine's temporary folder; a cluster
    session without it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "checkpoints and intermediate tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir=tempfile.gettempdir()))
    return sc.getCheckpointDir().rstrip("/")


def materialized(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared work folder and read back.

    For a small intermediate that a plan reads several times: each later
    read scans the stored rows instead of recomputing them from the
    sources, and the lineage ends there, so a lost executor costs no
    recomputation either.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(spark))
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below :func:`work_root`."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's estimate of a result's size, from the sizes of the files it reads."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def path_kind(spark: SparkSession, path: str) -> str | None:
    """"dir", "file" or None (missing) for a path on any Hadoop file system
    (local, HDFS, object stores), asked through the session's Hadoop
    configuration."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return None
    return "dir" if fs.getFileStatus(hadoop_path).isDirectory() else "file"
