"""Restartable Structured Streaming versions of the counting and ingest jobs.

Each job reads a table as a stream of arriving files and keeps its
progress in a checkpoint folder, so a stopped job resumes where it left
off without losing or repeating input:

* Row-by-row jobs (grep, ingest) append to file sinks, whose commit log
  makes every micro-batch land exactly once.
* Aggregating jobs keep their running aggregate in the checkpointed state
  store and emit only the keys a micro-batch changed ("update" mode).
  Each micro-batch is appended to its own ``batch=<id>`` folder; one that is
  replayed after a failure adds equal rows there.  :func:`read_latest` reads
  the current result: per key, one row of the newest batch.

No watermark is set: late rows (months or years after their date) still
update their key, as the results must count every row.  The state holds
one entry per key (word, year, airline-month).  Sessions from
:func:`tallyloom.session.build_session` keep it in RocksDB, outside the heap;
in other sessions set ``spark.sql.streaming.stateStore.providerClass``.

Every ``run_*`` function processes what has arrived (``availableNow``)
and returns once it is done; pass ``trigger`` to keep running instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tallyloom.functions.parsing import parse_int, parse_iso_date
from tallyloom.functions.text import tokens, whole_match
from tallyloom.operators.aggregates import round_half_up
from tallyloom.operators.filters import filter_valid_readings
from tallyloom.session import new_work_dir, path_kind
from tallyloom.sources.fixed_width import WEATHER_GOOD_QUALITY, WEATHER_MISSING, weather_readings
from tallyloom.sources.flights import FLIGHT_COLUMNS, UNPARSABLE_KEY, typed_flights

LINE_SCHEMA = StructType([StructField("line", StringType())])
FLIGHT_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in FLIGHT_COLUMNS])


def stream_source(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving at ``path`` as a stream.

    ``path`` is a folder that receives new files, or one file (then its
    folder is watched for that file name only).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_kind(spark, path) == "file":
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def _finish(query: StreamingQuery, trigger: dict | None) -> StreamingQuery:
    if not trigger:
        query.awaitTermination()
    return query


def changelog_writer(out_dir: str):
    """foreachBatch function appending each micro-batch to ``batch=<id>``.

    A micro-batch replayed after a failure has the same id and, computed
    from the same input and state, the same rows; its files may then sit
    beside those of the earlier attempt.  Readers take one row per key from
    the newest batch, so such copies never change a result, and nothing
    written before is ever deleted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(os.path.join(out_dir, f"batch={batch_id}"))
    return write


def read_latest(spark: SparkSession, out_dir: str, keys: list[str],
                snapshot_dir: str | None = None) -> DataFrame:
    """Current result of a change log: per key, the row of the newest batch.

    With ``snapshot_dir`` (written by :func:`compact_changelog`) only the
    batches after the snapshot are read - ``batch`` is a partition column,
    so older batch folders are pruned without being listed row by row -
    and merged with the snapshot's rows.
    """
    log = spark.read.parquet(out_dir)
    if snapshot_dir is not None and path_kind(spark, snapshot_dir) == "dir":
        snapshot = spark.read.parquet(snapshot_dir)
        upto = snapshot.agg(F.coalesce(F.max("batch"), F.lit(-1))).scalar()
        log = log.where(F.col("batch") > upto).unionByName(snapshot)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values, F.col("batch")), F.col("batch")).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def compact_changelog(spark: SparkSession, out_dir: str, keys: list[str], snapshot_dir: str,
                      new_snapshot_dir: str) -> None:
    """Write the current result of a change log, each row with the batch it
    came from, to ``new_snapshot_dir``; later reads pass it as the snapshot
    so they skip every batch it covers.  ``snapshot_dir`` is the previous
    snapshot (or a path that does not exist yet)."""
    log = spark.read.parquet(out_dir)
    if path_kind(spark, snapshot_dir) == "dir":
        snapshot = spark.read.parquet(snapshot_dir)
        upto = snapshot.agg(F.coalesce(F.max("batch"), F.lit(-1))).scalar()
        log = log.where(F.col("batch") > upto).unionByName(snapshot)
    values = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("__v"))
    latest.select(*keys, "__v.*").write.mode("errorifexists").parquet(new_snapshot_dir)


def _run_aggregate(agg: DataFrame, out_dir: str, checkpoint: str,
                   trigger: dict | None) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir))
    return _finish(_start(writer, checkpoint, trigger), trigger)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def run_word_count(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Running token counts of arriving text lines (read with
    ``read_latest(spark, out_dir, ["word"])``)."""
    lines = stream_source(spark, source, LINE_SCHEMA)
    counts = (lines.select(F.explode(tokens("line")).alias("word"))
              .groupBy("word").agg(F.count("*").alias("count")))
    return _run_aggregate(counts, out_dir, checkpoint, trigger)


def run_grep(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
             pattern: str, trigger: dict | None = None) -> StreamingQuery:
    """Append arriving lines whose whole text matches ``pattern`` to a
    Parquet folder (read it with ``spark.read.parquet(out_dir)``)."""
    lines = stream_source(spark, source, LINE_SCHEMA)
    matches = lines.where(whole_match("line", pattern))
    writer = matches.writeStream.format("parquet").outputMode("append").option("path", out_dir)
    return _finish(_start(writer, checkpoint, trigger), trigger)


def run_max_temperature(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running yearly maximum of valid temperatures over arriving weather lines."""
    readings = weather_readings(stream_source(spark, source, LINE_SCHEMA))
    valid = filter_valid_readings(readings, WEATHER_MISSING, WEATHER_GOOD_QUALITY)
    maxima = valid.groupBy("year").agg(F.max("air_temperature").alias("max_temperature"))
    return _run_aggregate(maxima, out_dir, checkpoint, trigger)


def run_airline_monthly_average(spark: SparkSession, source: str, out_dir: str,
                                checkpoint: str, year: int = 2008,
                                trigger: dict | None = None) -> StreamingQuery:
    """Running rounded mean arrival delay per airline and month of ``year``."""
    from tallyloom.plans.flights import valid_for_year
    valid = valid_for_year(stream_source(spark, source, FLIGHT_TEXT_SCHEMA), year)
    monthly = (valid.where(F.col("month").between(1, 12))
               .groupBy("airline_id", "month")
               .agg(round_half_up(F.avg("arr_delay_minutes")).cast("int").alias("avg_delay")))
    return _run_aggregate(monthly, out_dir, checkpoint, trigger)


def run_flight_ingest(spark: SparkSession, source: str, table_dir: str, quarantine_dir: str,
                      checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Typed ingest of arriving flight rows into a year/month partitioned
    table, with rows whose year, month or date do not parse appended to a
    quarantine folder with their reason.

    Two file-sink queries with their own checkpoints share the source; each
    commits every micro-batch exactly once, so a restart writes each row
    once to exactly one of the two outputs.
    """
    raw = stream_source(spark, source, FLIGHT_TEXT_SCHEMA)
    typed = typed_flights(raw)
    good = typed.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                       & F.col("flight_date").isNotNull())
    # A month's rows of one micro-batch end up in as many files as their size
    # asks for: adaptive execution splits large months and joins small ones.
    table = (good.hint("rebalance", "year", "month").writeStream.format("parquet").outputMode("append")
             .partitionBy("year", "month").option("path", table_dir))
    bad_key = (parse_int("year").isNull() | parse_int("month").isNull()
               | parse_iso_date("flight_date").isNull())
    rejected = raw.where(bad_key).withColumn("reason", F.lit(UNPARSABLE_KEY))
    quarantine = (rejected.writeStream.format("parquet").outputMode("append")
                  .option("path", quarantine_dir))
    queries = [_start(table, os.path.join(checkpoint, "table"), trigger),
               _start(quarantine, os.path.join(checkpoint, "quarantine"), trigger)]
    return [_finish(q, trigger) for q in queries]


# ---------------------------------------------------------------------------
# Whole-table runs: stream a table to completion and return the result
# ---------------------------------------------------------------------------

def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    work = new_work_dir(spark, name)
    return os.path.join(work, "out"), os.path.join(work, "checkpoint")


def word_count_streaming(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``corpus_lines`` through the running word count; its result."""
    out, ckpt = _folders(spark, "word-count")
    run_word_count(spark, os.path.join(base_dir, "corpus_lines.parquet"), out, ckpt)
    return read_latest(spark, out, ["word"])


def grep_streaming(spark: SparkSession, base_dir: str,
                   pattern: str = "[A-Z].*[.!?]") -> DataFrame:
    """Stream ``corpus_lines`` through the whole-line filter; the matches."""
    out, ckpt = _folders(spark, "grep")
    run_grep(spark, os.path.join(base_dir, "corpus_lines.parquet"), out, ckpt, pattern)
    return spark.read.schema(LINE_SCHEMA).parquet(out)


def max_temperature_streaming(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``weather_lines`` through the running yearly maximum; its result."""
    out, ckpt = _folders(spark, "max-temperature")
    run_max_temperature(spark, os.path.join(base_dir, "weather_lines.parquet"), out, ckpt)
    return read_latest(spark, out, ["year"])


def airline_monthly_average_streaming(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``flights`` through the running airline-month average; its result."""
    out, ckpt = _folders(spark, "airline-monthly")
    run_airline_monthly_average(spark, os.path.join(base_dir, "flights.parquet"), out, ckpt)
    return read_latest(spark, out, ["airline_id", "month"])


def flight_ingest_streaming(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``flights`` into a partitioned table and quarantine; the table."""
    work = new_work_dir(spark, "flight-ingest")
    table, quarantine = os.path.join(work, "table"), os.path.join(work, "quarantine")
    run_flight_ingest(spark, os.path.join(base_dir, "flights.parquet"), table, quarantine,
                      os.path.join(work, "checkpoint"))
    df = spark.read.parquet(table)
    return df.select(*FLIGHT_COLUMNS)
