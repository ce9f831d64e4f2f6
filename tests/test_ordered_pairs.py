"""Pairs counted in time order against pairs that are formed one by one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.ordered_pairs import ordered_pair_counts

SCHEMA = "hub string, planned int, actual long, n int"


@pytest.mark.parametrize("times", [["planned"], ["planned", "actual"]])
@pytest.mark.parametrize("low, high", [(0, 2400), (5, 5), (-2 ** 31, 2 ** 31 - 1), (-3, 4)])
def test_counts_match_formed_pairs(spark, times, low, high):
    pick = random.Random(high)
    time = lambda: pick.choice([None, low, high, pick.randint(low, high), pick.randint(low, high)])
    sides = [[(pick.choice(["a", "a", "a", "b", None]), time(), time(), pick.randint(1, 3)) for _ in range(60)] for _ in range(2)]
    got = ordered_pair_counts(*(spark.createDataFrame(side, SCHEMA) for side in sides), ["hub"], times)
    want = {}
    for a in sides[0]:
        for b in sides[1]:
            if a[0] == b[0] and all(None not in (a[i], b[i]) and a[i] < b[i] for i in range(1, len(times) + 1)):
                want[a[0]] = want.get(a[0], 0) + a[3] * b[3]
    assert {r["hub"]: r["pairs"] for r in got.collect()} == want


def test_no_rows_give_no_pairs(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert ordered_pair_counts(none, none, ["hub"], ["planned", "actual"]).count() == 0


def test_many_equal_flights_are_counted_not_paired(spark):
    """A million flights on each side make 10^12 pairs."""
    first = spark.range(1_000_000).selectExpr("'x' as hub", "cast(id % 1000 as int) as planned", "id % 1000 as actual", "1 as n")
    second = first.selectExpr("hub", "planned + 1000 as planned", "actual + 1000 as actual", "n")
    assert ordered_pair_counts(first, second, ["hub"], ["planned", "actual"]).first()["pairs"] == 10 ** 12


@pytest.mark.parametrize("times", [["planned"], ["planned", "actual"]])
def test_pairs_alike_in_a_column_do_not_count(spark, times):
    pick = random.Random(7)
    sides = [[(pick.choice(["a", "b", None]), pick.choice(["x", "y", None]), pick.randint(0, 9), pick.randint(0, 9), 1) for _ in range(60)]
             for _ in range(2)]
    # All rows of this key are alike, so it has no pair.
    sides[0].append(("c", "x", 1, 1, 1))
    sides[1].append(("c", "x", 2, 2, 1))
    first, second = (spark.createDataFrame(side, "hub string, other string, planned int, actual long, n int") for side in sides)
    got = ordered_pair_counts(first, second, ["hub"], times, apart="other")
    want = {}
    for a in sides[0]:
        for b in sides[1]:
            if a[0] == b[0] and a[1] != b[1] and all(a[i] < b[i] for i in range(2, len(times) + 2)):
                want[a[0]] = want.get(a[0], 0) + 1
    assert {r["hub"]: r["pairs"] for r in got.collect()} == want


def test_rows_travel_before_they_multiply(spark):
    """Splitting makes many rows of one, so nothing after it may be shuffled."""
    rows = spark.createDataFrame([("a", 1, 5, 1), ("a", 900, 2, 1)], SCHEMA)
    counts = ordered_pair_counts(rows, rows, ["hub"], ["planned", "actual"])
    plan = counts._jdf.queryExecution().executedPlan().toString()       # the last step comes first
    assert plan.rindex("Generate explode") < plan.index("Exchange")


def test_rows_travel_once(spark):
    """One shuffle serves all counts."""
    rows = spark.createDataFrame([("a", "x", 1, 5, 1), ("a", "y", 900, 2, 1)], "hub string, other string, planned int, actual long, n int")
    count = lambda **more: ordered_pair_counts(rows, rows, ["hub"], ["planned", "actual"], by_first_time="offered", **more)
    plan = lambda counts: counts._jdf.queryExecution().executedPlan().toString()
    assert plan(count()).count("Exchange") == 1
    apart = count(apart="other")
    assert [tuple(r) for r in apart.collect()] == [("a", 0, 1)]
    assert "ReusedExchange" in plan(apart)


def test_counts_are_summed_over_several_keys(spark):
    rows = spark.createDataFrame([(day, "x", time, time, 1) for day in (1, 2, 11) for time in range(3)],
                                 "day int, other string, planned int, actual long, n int")
    other = rows.selectExpr("day", "'y' as other", "planned", "actual", "n")
    got = ordered_pair_counts(rows, other, ["day"], ["planned", "actual"], apart="other", sum_by=[F.expr("day div 10").alias("ten")])
    assert sorted(map(tuple, got.collect())) == [(0, 6), (1, 3)]


@pytest.mark.parametrize("apart", [None, "other"])
def test_pairs_by_the_first_time_count_whatever_the_second(spark, apart):
    pick = random.Random(11)
    row = lambda: (pick.choice(["a", "b", None]), pick.choice(["x", "y", None]), pick.choice([None, *range(9)]), pick.choice([None, *range(9)]), pick.randint(1, 2))
    sides = [[row() for _ in range(60)] for _ in range(2)]
    # These come in order by the first time alone; the second row has no actual time.
    sides[0] += [("c", "x", 1, 7, 1), ("d", "x", 1, 7, 1)]
    sides[1] += [("c", "y", 2, 3, 1), ("d", "y", 2, None, 1)]
    first, second = (spark.createDataFrame(side, "hub string, other string, planned int, actual long, n int") for side in sides)
    got = ordered_pair_counts(first, second, ["hub"], ["planned", "actual"], apart=apart, by_first_time="offered")
    before = lambda a, b: None not in (a, b) and a < b
    want = {}
    for a in sides[0]:
        for b in sides[1]:
            if a[0] == b[0] and before(a[2], b[2]) and (apart is None or a[1] != b[1]):
                held, offered = want.get(a[0], (0, 0))
                want[a[0]] = held + a[4] * b[4] * before(a[3], b[3]), offered + a[4] * b[4]
    assert {r["hub"]: (r["pairs"], r["offered"]) for r in got.collect()} == want
    assert want["c"] == want["d"] == (0, 1)
