"""Plain or compressed text files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """Text files as one ``line`` column; ``.gz`` and other Hadoop codecs
    are decompressed by file extension.  Line order is not kept."""
    return spark.read.text(paths).withColumnRenamed("value", "line")


def read_folder_lines(spark: SparkSession, paths) -> DataFrame:
    """Text files as :func:`read_lines` gives them, each line with the name of
    the ``folder`` that holds its file."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return spark.read.text(paths).select(F.col("value").alias("line"), F.element_at(F.split(path, "/"), -2).alias("folder"))
