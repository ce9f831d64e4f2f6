"""Forecast arrival delays: accuracy, unseen airports, and what they depend on."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyloom.plans.forecast import arrival_delay_forecast


def rewritten(spark, base, folder, change):
    """The flight table of ``base`` after ``change``, in a folder of its own."""
    flights = spark.read.parquet(os.path.join(base, "flights.parquet"))
    change(flights).write.parquet(os.path.join(folder, "flights.parquet"))
    return folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_errors_are_a_tenth_below_those_of_the_departure_delay(spark, data_root, folder):
    got = arrival_delay_forecast(spark, os.path.join(data_root, folder))
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col(guess) - F.col("arr_delay"), 2)))
    row = got.agg(error("predicted_arr_delay"), error("dep_delay"), F.count_if(F.col("predicted_arr_delay").isNull()), F.count("*")).first()
    assert row[0] <= 0.9 * row[1] and row[2] == 0 and row[3] > 2000


def test_forecasts_ignore_arrivals_of_their_year(spark, sf_small, scratch_dir):
    late = rewritten(spark, sf_small, scratch_dir, lambda t: t.withColumns({
        name: F.when(F.col("year") == "2008", F.lit("500")).otherwise(F.col(name)) for name in ("arr_time", "arr_delay", "arr_delay_minutes")}))
    columns = ["flight_date", "airline_id", "flight_num", "origin", "dest", "dep_delay", "predicted_arr_delay"]
    plain = lambda base: sorted(tuple(r)[:-1] + (round(r[-1], 6),) for r in arrival_delay_forecast(spark, base).select(columns).collect())
    assert plain(sf_small) == plain(late)


def test_unseen_and_missing_values_have_a_forecast(spark, sf_small, scratch_dir):
    new = F.col("year") == "2008"
    base = rewritten(spark, sf_small, scratch_dir, lambda t: t.withColumns({
        "origin": F.when(new, F.lit("new")).otherwise(F.col("origin")), "airline_id": F.when(~new, F.col("airline_id")),
        "distance": F.when(~new, F.col("distance")), "crs_dep_time": F.when(new, F.lit("x")).otherwise(F.col("crs_dep_time"))}))
    got = arrival_delay_forecast(spark, base)
    assert got.count() > 0 and got.where("predicted_arr_delay is null or abs(predicted_arr_delay - dep_delay) > 60").count() == 0


def test_without_earlier_years_the_departure_delay_stands(spark, sf_small, scratch_dir):
    base = rewritten(spark, sf_small, scratch_dir, lambda t: t.where("year = '2008'"))
    got = arrival_delay_forecast(spark, base)
    assert got.count() > 0 and got.where("predicted_arr_delay <> dep_delay").count() == 0
