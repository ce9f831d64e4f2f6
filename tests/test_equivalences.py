"""Jobs that must agree with each other, and plan properties of every job."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from comparing import plan_text, sorted_rows
from tallyloom.operators.aggregates import word_count
from tallyloom.operators.joins import equi_join, latest_per_key, two_leg_join
from tallyloom.plans import flights, forum, records, text, weather


def test_initial_counts_are_filtered_word_counts(spark, sf_mid):
    full = word_count(text.corpus(spark, sf_mid))
    filtered = full.where(F.lower(F.substring("word", 1, 1)).isin("m", "n", "o", "p", "q"))
    got = text.word_count_m_to_q(spark, sf_mid).select("word", "count")
    assert sorted_rows(got.collect()) == sorted_rows(filtered.collect())


def test_full_join_is_inner_plus_symmetric_anti(spark, sf_mid):
    full = forum.user_comment_join_full(spark, sf_mid)
    parts = forum.user_comment_join_inner(spark, sf_mid).unionByName(
        forum.user_comment_join_anti(spark, sf_mid))
    assert sorted_rows(full.collect()) == sorted_rows(parts.collect())
    left = forum.user_comment_join_left(spark, sf_mid)
    left_parts = forum.user_comment_join_inner(spark, sf_mid).unionByName(
        forum.user_comment_join_anti(spark, sf_mid).where("user_line is not null"))
    assert sorted_rows(left.collect()) == sorted_rows(left_parts.collect())


def test_lookup_is_inner_join_on_current_users(spark, sf_mid):
    users = forum.user_lines(spark, sf_mid).select(
        F.col("line").alias("user_line"),
        F.regexp_extract("line", r'\sId="([^"]*)"', 1).alias("key"),
        F.regexp_extract("line", r'\sLastAccessDate="([^"]*)"', 1).alias("last"))
    users = users.where(F.col("user_line").rlike(r'\sId="'))
    users = users.withColumn("last", F.when(F.col("user_line").rlike(r'\sLastAccessDate="'),
                                            F.col("last")))
    current = latest_per_key(users, "key", ["last", "user_line"])
    comments = forum.comment_lines(spark, sf_mid).select(
        F.col("line").alias("comment_line"),
        F.regexp_extract("line", r'\sUserId="([^"]*)"', 1).alias("ckey")).where(
        F.col("comment_line").rlike(r'\sUserId="'))
    joined = equi_join(comments, current, "ckey", "key", "inner").select("comment_line", "user_line")
    lookup = forum.comment_user_lookup_inner(spark, sf_mid)
    assert sorted_rows(joined.collect()) == sorted_rows(lookup.collect())


def test_strict_pairs_are_loose_pairs_without_direct_legs(spark, sf_mid):
    legs = flights.completed_legs(flights.raw_flights(spark, sf_mid))
    loose = two_leg_join(legs, "ORD", "JFK").where("leg1_dest <> 'JFK' and leg2_origin <> 'ORD'")
    strict = two_leg_join(legs, "ORD", "JFK", strict=True)
    assert sorted_rows(loose.collect()) == sorted_rows(strict.collect())


def _jobs():
    skip = {"raw_flights", "completed_legs", "user_lines", "comment_lines", "post_lines",
            "corpus", "weather_lines", "sort_records", "user_comment_join",
            "comment_user_lookup", "sort_records_file_roundtrip"}
    for module in (flights, forum, text, weather, records):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith(("_", "write_"))
                    and params[:2] == ["spark", "base_dir"] and name not in skip):
                yield pytest.param(fn, id=name)


@pytest.mark.parametrize("job", list(_jobs()))
def test_plan_has_no_python_cartesian_or_global_window(spark, sf_small, job):
    plan = plan_text(job(spark, sf_small), "simple")
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin", "PythonUDF"):
        assert banned not in plan
    assert not re.search(r"Window \[[^\]]*\], \[\]", plan)
