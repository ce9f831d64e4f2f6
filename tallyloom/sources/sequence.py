"""Key/value records in Hadoop SequenceFiles, with the types the caller chooses.

DataFrames have no SequenceFile source.  These functions hand the rows to
Spark's own SequenceFile support inside the JVM, which turns columns into
Hadoop's record types and back; no record passes through Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class RecordType:
    """A column type and its names in the JVM."""

    java_class: str
    encoder: str        # of a DataFrame column
    writable: str       # prefix of Spark's converters to and from the Hadoop type


RECORD_TYPES = {
    "binary": RecordType("[B", "BINARY", "bytes"),                       # BytesWritable
    "string": RecordType("java.lang.String", "STRING", "string"),        # Text
    "int": RecordType("java.lang.Integer", "INT", "int"),                # IntWritable
    "bigint": RecordType("java.lang.Long", "LONG", "long"),              # LongWritable
    "float": RecordType("java.lang.Float", "FLOAT", "float"),            # FloatWritable
    "double": RecordType("java.lang.Double", "DOUBLE", "double"),        # DoubleWritable
    "boolean": RecordType("java.lang.Boolean", "BOOLEAN", "boolean"),    # BooleanWritable
}


def _record_types(*names: str) -> list[RecordType]:
    unknown = set(names) - RECORD_TYPES.keys()
    if unknown:
        raise ValueError(f"no record type for {', '.join(sorted(unknown))}; choose from {', '.join(RECORD_TYPES)}")
    return [RECORD_TYPES[name] for name in names]


def _class(jvm, name: str):
    return jvm.java.lang.Class.forName(name)


def _pair_encoder(jvm, types: list[RecordType]):
    encoders = jvm.org.apache.spark.sql.Encoders
    return encoders.tuple(*[getattr(encoders, t.encoder)() for t in types])


def write_sequence(df: DataFrame, path: str, key: str = "key", value: str = "value",
                   compression_codec: str | None = None) -> None:
    """Write two columns as SequenceFiles whose record types follow the columns'.

    There is one file for each partition of ``df``, named in their order, and
    rows keep their order within it.  Neither column may hold nulls.
    """
    jvm = df.sparkSession._jvm
    pairs = df.select(df[key].alias("_1"), df[value].alias("_2"))
    types = _record_types(*[kind for _, kind in pairs.dtypes])
    records = getattr(pairs._jdf, "as")(_pair_encoder(jvm, types)).rdd()
    factories = jvm.org.apache.spark.WritableFactory
    writer = jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(
        records, *[jvm.scala.reflect.ClassTag.apply(_class(jvm, t.java_class)) for t in types],
        *[getattr(factories, f"{t.writable}WritableFactory")() for t in types])
    writer.saveAsSequenceFile(path, jvm.scala.Option.apply(compression_codec and _class(jvm, compression_codec)))


def read_sequence(spark: SparkSession, path: str, key_type: str = "binary", value_type: str = "binary") -> DataFrame:
    """SequenceFiles (a file, folder or glob) as ``(key, value)`` of the given types."""
    jvm, types = spark._jvm, _record_types(key_type, value_type)
    converters = jvm.org.apache.spark.WritableConverter
    context = spark.sparkContext._jsc.sc()
    records = context.sequenceFile(
        path, context.defaultMinPartitions(), *[jvm.scala.reflect.ClassTag.apply(_class(jvm, t.java_class)) for t in types],
        *[getattr(converters, f"{t.writable}WritableConverterFn")() for t in types])
    return DataFrame(spark._jsparkSession.createDataset(records, _pair_encoder(jvm, types)).toDF(), spark).toDF("key", "value")


def write_sequence_outputs(df: DataFrame, path: str, outputs: int) -> None:
    """Write ``key`` and ``value`` as :func:`write_sequence` does, into folders
    ``output=0`` to ``output=<outputs - 1>`` of about as many partitions each.

    Files keep their names, so reading an output's files in name order, and the
    outputs by number, gives the partitions of ``df`` in order.
    """
    spark = df.sparkSession
    write_sequence(df, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted(name for status in files.listStatus(root) if (name := status.getPath().getName()).startswith("part-"))
    for output in range(outputs):
        files.mkdirs(hadoop.Path(root, f"output={output}"))
    for at, name in enumerate(parts):
        target = hadoop.Path(root, f"output={at * outputs // len(parts)}/{name}")
        if not files.rename(hadoop.Path(root, name), target):
            raise OSError(f"could not move {name} to {target}")
