"""Arrival delays forecast at departure, learned from earlier years.

A flight arrives about as late as it left, less what it makes up on the way.
A linear model estimates the minutes made up from what is known at departure;
its sums are taken by all tasks, so any number of flights can be learned from.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.parsing import parse_int
from tallyloom.plans.flights import raw_flights, with_keys
from tallyloom.sources.flights import is_completed, typed_flights

FORECAST_YEAR = 2008
RESULT = ["flight_date", "airline_id", "flight_num", "origin", "dest", "dep_delay", "arr_delay"]
KINDS = ["airline", "from_airport", "to_airport", "planned_hour", "season"]
PULL_TO_ZERO = 0.01         # keeps rare airports near the average


def departed_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed flights that left with a known delay, and what the model reads of them."""
    flights = with_keys(typed_flights(raw_flights(spark, base_dir), (*RESULT, "year", "month", "cancelled", "diverted", "distance", "crs_dep_time")))
    return flights.where(is_completed() & F.col("dep_delay").isNotNull()).select(
        "year", *RESULT, "distance", F.col("airline_id").cast("string").alias("airline"),
        F.upper("origin").alias("from_airport"), F.upper("dest").alias("to_airport"),
        F.floor(parse_int("crs_dep_time") / 100).cast("string").alias("planned_hour"), F.col("month").cast("string").alias("season"))


def fit_minutes_made_up(flights: DataFrame):
    """The model of ``dep_delay - arr_delay``, or None without any flight to learn from.

    Airlines, airports and other kinds that it never saw, and missing ones,
    count as average.
    """
    known = flights.where("arr_delay is not null").withColumn("made_up", F.col("dep_delay") - F.col("arr_delay"))
    if known.isEmpty():
        return None
    numbered, encoded = [f"{kind}_number" for kind in KINDS], [f"{kind}_known" for kind in KINDS]
    return Pipeline(stages=[
        StringIndexer(inputCols=KINDS, outputCols=numbered, handleInvalid="keep"),
        OneHotEncoder(inputCols=numbered, outputCols=encoded),
        VectorAssembler(inputCols=["dep_delay", "miles", *encoded], outputCol="features"),
        LinearRegression(labelCol="made_up", predictionCol="expected", regParam=PULL_TO_ZERO)]).fit(known)


def arrival_delay_forecast(spark: SparkSession, base_dir: str, year: int = FORECAST_YEAR) -> DataFrame:
    """Every completed flight of ``year`` with its forecast arrival delay.

    Only flights of earlier years are learned from; without any, a flight is
    expected to arrive as late as it left.
    """
    flights = departed_flights(spark, base_dir)
    past = flights.where(F.col("year") < year)
    usual = past.agg(F.avg("distance")).first()[0] or 0.0
    miles = F.coalesce("distance", F.lit(usual)).alias("miles")
    model = fit_minutes_made_up(past.select("*", miles))
    asked = flights.where(F.col("year") == year).select("*", miles)
    forecast = model.transform(asked) if model else asked.withColumn("expected", F.lit(0.0))
    return forecast.select(*RESULT, (F.col("dep_delay") - F.col("expected")).alias("predicted_arr_delay"))
