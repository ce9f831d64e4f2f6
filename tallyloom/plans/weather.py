"""Weather jobs over fixed-width ``weather_lines``: parse, validate, maxima,
hottest records and year-grouped sorted outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.aggregates import max_by_key
from tallyloom.operators.filters import filter_valid_readings
from tallyloom.sources import read_table
from tallyloom.sources.fixed_width import (
    WEATHER_GOOD_QUALITY, WEATHER_MISSING, weather_readings)
from tallyloom.sources.sinks import write_delimited, write_grouped_sorted


def weather_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_lines").select("line")


def parse_weather_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line as a typed reading; a malformed line fails the job."""
    return weather_readings(weather_lines(spark, base_dir))


def write_weather_table(readings: DataFrame, path: str) -> None:
    """Store the typed readings as a Parquet table."""
    readings.write.mode("errorifexists").parquet(path)


def _valid(spark, base_dir, keep=()) -> DataFrame:
    readings = weather_readings(weather_lines(spark, base_dir), keep=keep)
    return filter_valid_readings(readings, WEATHER_MISSING, WEATHER_GOOD_QUALITY)


def valid_weather_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with a present temperature and a trusted quality code."""
    return _valid(spark, base_dir).select("year", "air_temperature", "quality")


def max_temperature_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest valid temperature of every year with a valid reading."""
    return max_by_key(_valid(spark, base_dir), "year", "air_temperature", "max_temperature")


def write_yearly_maxima(maxima: DataFrame, path: str) -> None:
    """Tab-separated ``year, max_temperature`` lines."""
    write_delimited(maxima.select("year", "max_temperature"), path, sep="\t")


def hottest_reading_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, the reading with the highest valid temperature and its line.

    The maxima come from a hash aggregate over numbers alone; only lines that
    reach their year's maximum are then compared.  Years have four digits, so
    the maxima fit into every task.  Among equal temperatures the greatest
    line is kept, which makes the choice repeatable.
    """
    maxima = max_by_key(_valid(spark, base_dir), "year", "air_temperature", "air_temperature")
    hottest = _valid(spark, base_dir, keep=("line",)).join(F.broadcast(maxima), ["year", "air_temperature"])
    return hottest.groupBy("year", "air_temperature").agg(F.max("line").alias("line"))


def write_hottest_by_year(hottest: DataFrame, path: str) -> None:
    """Tab-separated ``year, air_temperature, line`` in year order (one sorted
    pass with range partitioning; part files follow the order)."""
    write_delimited(hottest.orderBy("year"), path, sep="\t")


def weather_by_year_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings (year, air_temperature); the writer orders them."""
    return _valid(spark, base_dir).select("year", "air_temperature")


def write_weather_by_year(readings: DataFrame, path: str) -> None:
    """Each year's readings in one output folder, hottest first.

    The spread key lets a year with very many readings, even many equal
    temperatures, be split over tasks while its folder stays ordered.
    """
    write_grouped_sorted(readings, path, "year", [F.desc("air_temperature")],
                         spread=F.monotonically_increasing_id())


def weather_monthly_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, year and month of the observation date: highest and
    lowest valid temperature and the number of valid readings."""
    valid = _valid(spark, base_dir)
    return (valid.groupBy("station", "year", F.month("observation_date").alias("month"))
            .agg(F.max("air_temperature").alias("max_temperature"),
                 F.min("air_temperature").alias("min_temperature"),
                 F.count("*").alias("readings")))
