"""Legal but unusual input, and broken fields among good rows, with expected
values written by hand.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tallyloom import cli
from tallyloom.functions.parsing import parse_double, parse_iso_timestamp, parse_truncated_int
from tallyloom.functions.xml import attribute, xml_unescape
from tallyloom.plans import flights, forum
from tallyloom.sources.flights import FLIGHT_COLUMNS
from tallyloom.sources.xml_rows import USER_FIELDS, typed_rows
from tallyloom.streaming import jobs as streaming


def column(spark, values, expression):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in rows.orderBy("i").select(expression(F.col("v"))).collect()]


def write_table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def write_flights(spark, folder, rows):
    rows = [{"cancelled": "0.00", "diverted": "0.00", "flight_date": "2008-01-05", "year": "2008", "month": "1",
             "carrier": "AA", "unique_carrier": "AA", "airline_id": "19805", **row} for row in rows]
    write_table(spark, folder, "flights", [tuple(row.get(c) for c in FLIGHT_COLUMNS) for row in rows],
                ", ".join(f"{c} string" for c in FLIGHT_COLUMNS))


def test_attribute_is_never_read_from_inside_a_value(spark):
    lines = ['<row Text="select x where UserId=" UserId="5" />', '  <row Id="1" AboutMe=" Id=" UserId="" />',
             '<row Text="a UserId=" />', '<row AccountUserId="9" UserId="7" UserId="8" />']
    assert column(spark, lines, lambda c: attribute(c, "UserId")) == ["5", "", None, "7"]


def test_misleading_values_give_the_right_keys(spark, scratch_dir):
    users = ['<row Id="5" Reputation="70" AboutMe="see Reputation=" Location="x Id=" />',
             '<row AboutMe="my Id=" Id="6" Reputation="900" />']
    comments = ['<row Id="1" Text="where UserId=" UserId="5" />', '<row Id="2" Text="t" UserId="5" />']
    write_table(spark, scratch_dir, "user_rows", [(u,) for u in users], "line string")
    write_table(spark, scratch_dir, "comment_rows", [(c,) for c in comments], "line string")
    assert forum.user_comment_join_inner(spark, scratch_dir).count() == 2
    assert forum.comment_user_lookup_inner(spark, scratch_dir).count() == 2
    assert [r[0] for r in forum.distinct_commenters(spark, scratch_dir).collect()] in (["5"], [5])
    top = forum.top_ten_users_by_reputation(spark, scratch_dir).orderBy("rank").collect()
    assert [(r["reputation"], r["id"]) for r in top] == [(900, "6"), (70, "5")]


def test_references_of_any_length_and_byte_order_marks_decode(spark):
    values = ["&#x0000000041;&#0000000065;", "a&#xFEFF;b", "&#x110000;", "&#99999999999;", "&#x1F600;&amp;#65;", "&#0;"]
    assert column(spark, values, xml_unescape) == [
        "AA", "a﻿b", "&#x110000;", "&#99999999999;", "\U0001f600&#65;", "&#0;"]


def test_fractions_of_any_length_are_cut_to_microseconds(spark):
    got = column(spark, ["2010-01-02T03:04:05.1234567891", "2010-01-02T03:04:05.5", "2010-01-02T03:04:05."],
                 lambda c: parse_iso_timestamp(c).cast("string"))
    assert got == ["2010-01-02 03:04:05.123456", "2010-01-02 03:04:05.5", None]


def test_encoded_numbers_and_dates_are_read(spark):
    line = '<row Id="&#49;2" Reputation="&#x2D;7" Views="1&#32;" CreationDate="2010-01-02&#84;03:04:05" DisplayName="&amp;#49;" />'
    users = typed_rows(spark.createDataFrame([(line,)], "line string"), USER_FIELDS)
    row = users.withColumn("creation_date", F.col("creation_date").cast("string")).first()
    assert (row["id"], row["reputation"], row["views"], row["display_name"], row["creation_date"]) == (
        12, -7, 1, "&#49;", "2010-01-02 03:04:05")


def test_only_decimal_text_is_a_number(spark):
    values = ["NaN", "Infinity", "5d", "0x1p3", "1e999", "", None, " -07.50 ", ".5", "1e2", "3."]
    assert column(spark, values, parse_double) == [None] * 7 + [-7.5, 0.5, 100.0, 3.0]
    assert column(spark, ["1d", "1.9", "-1.9"], parse_truncated_int) == [None, 1, -1]


def test_broken_delays_change_no_average(spark, scratch_dir):
    write_flights(spark, scratch_dir, [{"arr_delay_minutes": d, "dep_time": "0800"} for d in ("20", "40", "NaN", "Infinity", "5d")])
    average = flights.airline_monthly_average_delay(spark, scratch_dir).collect()
    assert [r["avg_delay"] for r in average] == [30]


def test_extreme_months_never_stop_a_connection_job(spark, scratch_dir):
    legs = [{"origin": "ORD", "dest": "AAA", "arr_time": "0900", "dep_time": "0800", "arr_delay_minutes": "1.5"},
            {"origin": "aaa", "dest": "jfk", "arr_time": "1200", "dep_time": "1000", "arr_delay_minutes": "2.25"},
            {"origin": "AAA", "dest": "JFK", "arr_time": "1200", "dep_time": "1000", "arr_delay_minutes": "3", "airline_id": "007"}]
    write_flights(spark, scratch_dir, legs + [legs[0]] + [{**leg, "month": "2147483647"} for leg in legs]
                  + [{**leg, "year": "-2147483648"} for leg in legs])
    assert flights.completed_flight_legs(spark, scratch_dir).count() == 4
    assert [tuple(r) for r in flights.connection_delay_by_airline(spark, scratch_dir).collect()] == [(7, 2, 9.0, 4.5)]
    strict = flights.strict_connection_summary(spark, scratch_dir).first()
    assert (strict["pairs"], strict["delay_sum"]) == (4, 14)      # twice 3.75 and 4.5, each cut to whole minutes


def test_a_snapshot_of_an_empty_log_hides_nothing(spark, scratch_dir):
    log, snapshot = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "snapshot")
    write = streaming.changelog_writer(log)
    write(spark.createDataFrame([], "key string, n long"), 0)
    streaming.compact_changelog(spark, log, ["key"], os.path.join(scratch_dir, "none"), snapshot)
    write(spark.createDataFrame([("a", 3)], "key string, n long"), 1)
    assert [tuple(r)[:2] for r in streaming.read_latest(spark, log, ["key"], snapshot).collect()] == [("a", 3)]


def test_flight_table_has_one_file_for_each_small_month(spark, scratch_dir):
    write_flights(spark, scratch_dir, [{"month": str(1 + n % 12), "flight_date": f"2008-{1 + n % 12:02d}-03"} for n in range(240)])
    out = os.path.join(scratch_dir, "table")
    flights.write_flight_table(flights.ingest_flight_records(spark, scratch_dir).repartition(8), out)
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(out) for f in files) == 12


def test_runner_takes_a_pattern(spark, scratch_dir):
    write_table(spark, scratch_dir, "corpus_lines", [("b1",), ("ab1",), ("b22",)], "line string")
    out = os.path.join(scratch_dir, "out")
    assert cli.main(["grep_lines", scratch_dir, out, "--pattern", "b[0-9]+"]) == 0
    assert sorted(r[0] for r in spark.read.text(out).collect()) == ["b1", "b22"]
