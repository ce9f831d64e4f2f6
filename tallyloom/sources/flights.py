"""On-time flight records: raw text fields to the declared typed schema.

The raw table holds the 55 CSV fields as text exactly as written (header
rows, '0.00' flags, empty fields and all).  :func:`typed_flights` applies
the declared types with lenient parsing; :func:`flag_flight_errors` adds
the strict-policy rejection reason used by the quarantine outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.parsing import (
    parse_double, parse_int, parse_iso_date, parse_long, parse_truncated_int)

# Declared flight schema: column name and type, in CSV header order.  The
# kind "flag" marks int columns holding numbers that are cut to their
# integer part ('1.00' is 1).
FLIGHT_SCHEMA = (
    ("year", "int"), ("quarter", "int"), ("month", "int"), ("day_of_month", "int"),
    ("day_of_week", "int"), ("flight_date", "date"), ("unique_carrier", "string"),
    ("airline_id", "long"), ("carrier", "string"), ("tail_num", "string"),
    ("flight_num", "string"), ("origin", "string"), ("origin_city_name", "string"),
    ("origin_state", "string"), ("origin_state_fips", "string"),
    ("origin_state_name", "string"), ("origin_wac", "flag"), ("dest", "string"),
    ("dest_city_name", "string"), ("dest_state", "string"), ("dest_state_fips", "string"),
    ("dest_state_name", "string"), ("dest_wac", "flag"), ("crs_dep_time", "string"),
    ("dep_time", "long"), ("dep_delay", "double"), ("dep_delay_minutes", "double"),
    ("dep_del15", "double"), ("departure_delay_groups", "flag"), ("dep_time_blk", "string"),
    ("taxi_out", "flag"), ("wheels_off", "string"), ("wheels_on", "string"),
    ("taxi_in", "flag"), ("crs_arr_time", "string"), ("arr_time", "long"),
    ("arr_delay", "double"), ("arr_delay_minutes", "double"), ("arr_del15", "double"),
    ("arrival_delay_groups", "flag"), ("arr_time_blk", "string"), ("cancelled", "flag"),
    ("cancellation_code", "string"), ("diverted", "flag"), ("crs_elapsed_time", "double"),
    ("actual_elapsed_time", "double"), ("air_time", "double"), ("flights", "double"),
    ("distance", "double"), ("distance_group", "long"), ("carrier_delay", "double"),
    ("weather_delay", "double"), ("nas_delay", "long"), ("security_delay", "long"),
    ("late_aircraft_delay", "long"),
)
FLIGHT_COLUMNS = tuple(name for name, _ in FLIGHT_SCHEMA)

# The eleven itinerary fields that the connection jobs carry per leg.
LEG_COLUMNS = ("flight_num", "year", "month", "origin", "dest", "flight_date",
               "arr_time", "dep_time", "cancelled", "diverted", "arr_delay_minutes")

_PARSERS = {
    "int": parse_int,
    "long": parse_long,
    "double": parse_double,
    "flag": parse_truncated_int,
    "date": parse_iso_date,
    "string": lambda c: c,
}


def read_flights_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Quoted flight CSV files as raw text fields.

    Every field is read as a string, quotes honour doubled quotes, and rows
    with extra fields keep the first 55; typing happens in
    :func:`typed_flights` so bad fields become nulls instead of failing.
    """
    from pyspark.sql.types import StringType, StructField, StructType
    schema = StructType([StructField(name, StringType()) for name in FLIGHT_COLUMNS])
    return (spark.read.schema(schema)
            .option("header", str(header).lower())
            .option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(path))


def typed_column(name: str) -> Column:
    """One raw column cast to its declared type."""
    kind = dict(FLIGHT_SCHEMA)[name]
    return _PARSERS[kind](F.col(name)).alias(name)


def typed_flights(raw: DataFrame, columns=FLIGHT_COLUMNS) -> DataFrame:
    """Cast the raw text fields to the declared types.

    Only the requested columns are parsed, so column pruning still reaches
    the Parquet scan.  Unparsable fields become null.
    """
    return raw.select(*[typed_column(name) for name in columns])


def is_completed(cancelled="cancelled", diverted="diverted") -> Column:
    """Neither cancelled nor diverted; unknown flags do not qualify."""
    c = F.col(cancelled) if isinstance(cancelled, str) else cancelled
    d = F.col(diverted) if isinstance(diverted, str) else diverted
    return c.isNotNull() & d.isNotNull() & (c != 1) & (d != 1)


# Rejection reasons of the strict record policy, in the order they apply.
UNPARSABLE_KEY = "unparsable_key"
UNPARSABLE_FLAG = "unparsable_flag"
MISSING_TIME = "missing_time"
MISSING_DELAY = "missing_delay"


def rejection_reason() -> Column:
    """Why the strict policy rejects a raw flight row, or null if it passes.

    Works on the raw text columns: the key (year, month, flight_date) must
    parse, both flags must be numbers, and a completed flight needs integer
    departure and arrival times and a numeric arrival delay.
    """
    year, month = parse_int("year"), parse_int("month")
    date = parse_iso_date("flight_date")
    cancelled, diverted = parse_truncated_int("cancelled"), parse_truncated_int("diverted")
    completed = is_completed(cancelled, diverted)
    return (F.when(year.isNull() | month.isNull() | date.isNull(), F.lit(UNPARSABLE_KEY))
            .when(cancelled.isNull() | diverted.isNull(), F.lit(UNPARSABLE_FLAG))
            .when(completed & (parse_long("dep_time").isNull()
                               | parse_long("arr_time").isNull()), F.lit(MISSING_TIME))
            .when(completed & parse_double("arr_delay_minutes").isNull(),
                  F.lit(MISSING_DELAY)))


def flag_flight_errors(raw: DataFrame) -> DataFrame:
    """The raw rows plus a ``reason`` column (null for rows that pass)."""
    return raw.withColumn("reason", rejection_reason())


def read_flights(raw: DataFrame, on_error: str = "null", columns=FLIGHT_COLUMNS) -> DataFrame:
    """Typed flights under a bad-record policy.

    * ``null``: every row, unparsable fields null (header rows included);
    * ``skip``: rows the strict policy rejects (see :func:`rejection_reason`)
      are dropped;
    * ``fail``: the first rejected row stops the job with its reason.
    """
    if on_error == "null":
        return typed_flights(raw, columns)
    flagged = flag_flight_errors(raw)
    reason = F.col("reason")
    if on_error == "skip":
        return typed_flights(flagged.where(reason.isNull()), columns)
    if on_error == "fail":
        message = F.concat(F.lit("rejected flight record ("), reason, F.lit("): "),
                           F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in
                                              ("year", "month", "flight_date", "flight_num")]))
        checked = flagged.where(F.when(reason.isNotNull(), F.raise_error(message))
                                .otherwise(F.lit(True)))
        return typed_flights(checked, columns)
    raise ValueError("on_error must be null, skip or fail")
