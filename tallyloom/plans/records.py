"""Binary key/value record jobs over ``sort_records``: total sort, sort
within hash partitions, and a key/value container file round trip.

Binary keys order by unsigned byte-wise comparison with a proper prefix
first, which is Spark's own ordering of ``binary`` values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.ordering import sort_partitioned, sort_total_outputs
from tallyloom.session import new_work_dir
from tallyloom.sources import read_table
from tallyloom.sources.sequence import read_sequence, write_sequence, write_sequence_outputs

OUTPUTS = 10


def sort_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sort_records").select("key", "value")


def total_sort_outputs(spark: SparkSession, base_dir: str, outputs: int = OUTPUTS,
                       partitions: int | None = None) -> DataFrame:
    """All records in one global key order, with the ``output`` each belongs
    to; the task count (default: the session's shuffle partitions, at least
    ``outputs``) does not depend on the number of outputs.

    The row position joins the range key as a tie-breaker, so many records
    sharing one key (even identical copies) are still split over tasks.
    """
    tasks = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return sort_total_outputs(sort_records(spark, base_dir), ["key"], outputs, tasks,
                              spread=F.monotonically_increasing_id())


def total_sort_records(spark: SparkSession, base_dir: str, outputs: int = OUTPUTS) -> DataFrame:
    """All records in one global key order (see :func:`total_sort_outputs`)."""
    return total_sort_outputs(spark, base_dir, outputs).drop("output")


def partitioned_sort_outputs(spark: SparkSession, base_dir: str,
                             outputs: int = OUTPUTS) -> DataFrame:
    """Records with the ``output`` their key hashes to, each output in key order."""
    return sort_partitioned(sort_records(spark, base_dir), ["key"], outputs,
                            spread=F.monotonically_increasing_id())


def sort_records_within_partitions(spark: SparkSession, base_dir: str,
                                   outputs: int = OUTPUTS) -> DataFrame:
    """Records spread over outputs by key hash, each output sorted by key."""
    return partitioned_sort_outputs(spark, base_dir, outputs).drop("output")


def write_records(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write binary records.  With an ``output`` column each output is a
    folder ``output=<i>/`` whose part files, in name order, keep the rows'
    order; SequenceFiles keep one file per partition."""
    if fmt == "sequence":
        write_sequence(df, path)
    elif "output" in df.columns:
        df.write.mode("errorifexists").partitionBy("output").format(fmt).save(path)
    else:
        df.write.mode("errorifexists").format(fmt).save(path)


def sort_records_file_roundtrip(spark: SparkSession, base_dir: str,
                                folder: str | None = None) -> DataFrame:
    """Write all records as a SequenceFile and return what reads back.

    The file goes to ``folder`` or a fresh folder under the session's
    checkpoint folder, a location every executor can reach.
    """
    target = folder or os.path.join(new_work_dir(spark, "records"), "sequence")
    write_sequence(sort_records(spark, base_dir), target)
    return read_sequence(spark, target)


def sort_record_file(spark: SparkSession, source: str, target: str, key_type: str = "binary",
                     value_type: str = "binary", outputs: int = OUTPUTS, partitions: int | None = None) -> DataFrame:
    """Sort key/value record files by key into ``outputs`` folders below
    ``target``, and return the sorted records as read from there.

    Types are those of :data:`tallyloom.sources.sequence.RECORD_TYPES`; numbers
    order as numbers, and the files written hold the types of those read.  The
    number of tasks (the session's shuffle partitions unless given) may be far
    larger than ``outputs``, and copies of one key are split over tasks.
    """
    tasks = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    records = read_sequence(spark, source, key_type, value_type).withColumn("__spread", F.monotonically_increasing_id())
    ordered = sort_total_outputs(records, ["key"], outputs, tasks, spread=F.col("__spread"))
    write_sequence_outputs(ordered, target, outputs)
    return read_sequence(spark, os.path.join(target, "output=*"), key_type, value_type)
