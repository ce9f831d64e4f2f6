"""Streaming jobs: input arriving in two parts, with a stop and restart from
the checkpoint in between, gives exactly the batch result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from comparing import sorted_rows
from tallyloom.operators.aggregates import word_count
from tallyloom.plans import flights, text, weather
from tallyloom.sources.flights import FLIGHT_COLUMNS
from tallyloom.streaming import jobs


def arrive(source: str, name: str, table) -> None:
    """Drop one more Parquet file into the watched folder."""
    os.makedirs(source, exist_ok=True)
    pq.write_table(table, os.path.join(source, f"{name}.parquet"))


def halves(path: str):
    table = pq.read_table(path)
    mid = table.num_rows // 2
    return table.slice(0, mid), table.slice(mid)


def test_word_count_restart_counts_each_line_once(spark, sf_small, scratch_dir):
    first, second = halves(os.path.join(sf_small, "corpus_lines.parquet"))
    source, out, ckpt = (os.path.join(scratch_dir, d) for d in ("in", "out", "ckpt"))
    arrive(source, "a", first)
    jobs.run_word_count(spark, source, out, ckpt)
    partial = sorted_rows(jobs.read_latest(spark, out, ["word"]).collect())
    # stop, more input arrives, restart from the same checkpoint (twice)
    arrive(source, "b", second)
    jobs.run_word_count(spark, source, out, ckpt)
    jobs.run_word_count(spark, source, out, ckpt)
    got = sorted_rows(jobs.read_latest(spark, out, ["word"]).collect())
    want = sorted_rows(word_count(text.corpus(spark, sf_small)).collect())
    assert got == want and partial != want


def test_grep_restart_writes_each_match_once(spark, sf_small, scratch_dir):
    first, second = halves(os.path.join(sf_small, "corpus_lines.parquet"))
    source, out, ckpt = (os.path.join(scratch_dir, d) for d in ("in", "out", "ckpt"))
    arrive(source, "a", first)
    jobs.run_grep(spark, source, out, ckpt, text.SENTENCE_PATTERN)
    arrive(source, "b", second)
    jobs.run_grep(spark, source, out, ckpt, text.SENTENCE_PATTERN)
    jobs.run_grep(spark, source, out, ckpt, text.SENTENCE_PATTERN)
    got = sorted(r.line for r in spark.read.parquet(out).collect())
    want = sorted(r.line for r in text.grep_lines(spark, sf_small).collect())
    assert got == want


def test_max_temperature_late_lines_still_count(spark, sf_small, scratch_dir):
    table = pq.read_table(os.path.join(sf_small, "weather_lines.parquet"))
    # later arrivals hold old years too
    first, second = table.slice(0, table.num_rows // 3), table.slice(table.num_rows // 3)
    source, out, ckpt = (os.path.join(scratch_dir, d) for d in ("in", "out", "ckpt"))
    arrive(source, "a", first)
    jobs.run_max_temperature(spark, source, out, ckpt)
    arrive(source, "b", second)
    jobs.run_max_temperature(spark, source, out, ckpt)
    got = sorted_rows(jobs.read_latest(spark, out, ["year"]).collect())
    want = sorted_rows(weather.max_temperature_per_year(spark, sf_small).collect())
    assert got == want


def test_airline_average_restart(spark, sf_small, scratch_dir):
    first, second = halves(os.path.join(sf_small, "flights.parquet"))
    source, out, ckpt = (os.path.join(scratch_dir, d) for d in ("in", "out", "ckpt"))
    arrive(source, "a", first)
    jobs.run_airline_monthly_average(spark, source, out, ckpt)
    arrive(source, "b", second)
    jobs.run_airline_monthly_average(spark, source, out, ckpt)
    got = sorted_rows(jobs.read_latest(spark, out, ["airline_id", "month"]).collect())
    want = sorted_rows(flights.airline_monthly_average_delay(spark, sf_small).collect())
    assert got == want


def test_flight_ingest_restart_table_and_quarantine(spark, odd_dir, scratch_dir):
    first, second = halves(os.path.join(odd_dir, "flights.parquet"))
    source = os.path.join(scratch_dir, "in")
    table, quarantine, ckpt = (os.path.join(scratch_dir, d) for d in ("table", "bad", "ckpt"))
    arrive(source, "a", first)
    jobs.run_flight_ingest(spark, source, table, quarantine, ckpt)
    arrive(source, "b", second)
    jobs.run_flight_ingest(spark, source, table, quarantine, ckpt)
    got = spark.read.parquet(table).select(*FLIGHT_COLUMNS)
    want = flights.ingest_flight_records(spark, odd_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    raw = flights.raw_flights(spark, odd_dir)
    rejected = flights.flight_record_quarantine(spark, odd_dir)
    dropped = rejected.where("reason = 'unparsable_key'").drop("reason")
    bad = spark.read.parquet(quarantine)
    assert set(r.reason for r in bad.collect()) <= {"unparsable_key"}
    bad_rows = bad.select(*FLIGHT_COLUMNS)
    assert bad_rows.exceptAll(dropped).count() == 0 and dropped.exceptAll(bad_rows).count() == 0
    assert bad.count() + got.count() == raw.count()


def test_changelog_compaction(spark, sf_small, scratch_dir):
    first, second = halves(os.path.join(sf_small, "corpus_lines.parquet"))
    source, out, ckpt = (os.path.join(scratch_dir, d) for d in ("in", "out", "ckpt"))
    snap1, snap2 = os.path.join(scratch_dir, "snap1"), os.path.join(scratch_dir, "snap2")
    arrive(source, "a", first)
    jobs.run_word_count(spark, source, out, ckpt)
    jobs.compact_changelog(spark, out, ["word"], snap1 + "-missing", snap1)
    arrive(source, "b", second)
    jobs.run_word_count(spark, source, out, ckpt)
    want = sorted_rows(word_count(text.corpus(spark, sf_small)).collect())
    assert sorted_rows(jobs.read_latest(spark, out, ["word"], snap1).collect()) == want
    jobs.compact_changelog(spark, out, ["word"], snap1, snap2)
    assert sorted_rows(spark.read.parquet(snap2).drop("batch").collect()) == want
    assert sorted_rows(jobs.read_latest(spark, out, ["word"], snap2).collect()) == want
