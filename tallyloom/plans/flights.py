"""Flight jobs: connections, validation, typed ingest and monthly profiles.

Every job takes the session and the folder holding the ``flights`` table
and returns a DataFrame; the ``write_*`` functions run the same job and
store its outputs.  Only the columns a job needs are parsed, so the scan
reads just those columns and the month and airport filters are pushed into
it where they are stated on raw columns.
"""

from __future__ import annotations

import os
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.aggregates import (
    monthly_average, monthly_profile, monthly_wide, observe_totals, profile_text,
    round_half_up, truncated_summary)
from tallyloom.operators.filters import filter_completed, filter_month_range, filter_route, in_month_range
from tallyloom.operators.joins import (
    connection_delay_totals, connection_truncated_totals, two_leg_join, upper_airports)
from tallyloom.operators.ordered_pairs import ordered_pair_counts
from tallyloom.session import materialized
from tallyloom.sources import read_table
from tallyloom.sources.flights import (
    LEG_COLUMNS, MISSING_DELAY, MISSING_TIME, flag_flight_errors,
    is_completed, read_flights_csv, typed_flights)
from tallyloom.sources.sinks import (
    delimited_line, write_delimited, write_grouped_sorted, write_routed_sorted,
    write_single_row)
from tallyloom.functions.parsing import (
    parse_double, parse_int, parse_iso_date, parse_long, parse_truncated_int)

# Default period and route of the connection jobs.
ORIGIN, DEST = "ORD", "JFK"
PERIOD = ((2007, 6), (2008, 5))
PERIOD_1988 = ((1988, 4), (1988, 12))
PERIOD_DEC_JAN = ((2007, 12), (2008, 1))
PROFILE_YEAR = 2008


def raw_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flights")


def route_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw flights from ORIGIN or to DEST, whatever the case of the codes.

    All spellings are listed, so the scan can skip other flights; a
    condition on the upper-cased code could not be pushed down.
    """
    spellings = lambda code: ["".join(letters) for letters in product(*zip(code, code.lower()))]
    return raw_flights(spark, base_dir).where(
        F.col("origin").isin(spellings(ORIGIN)) | F.col("dest").isin(spellings(DEST)))


def completed_legs(raw: DataFrame, start=PERIOD[0], end=PERIOD[1],
                   fold_case: bool = False, require_values: bool = False,
                   more: tuple[str, ...] = ()) -> DataFrame:
    """Typed completed flights of a month range with the itinerary fields
    and any ``more`` that are named.

    ``fold_case`` upper-cases airport codes; ``require_values`` drops legs
    without departure time, arrival time or arrival delay (the strict jobs
    quarantine those instead of pairing them).
    """
    legs = filter_completed(filter_month_range(typed_flights(raw, (*LEG_COLUMNS, *more)), start, end))
    if fold_case:
        legs = upper_airports(legs)
    if require_values:
        legs = legs.where(F.col("dep_time").isNotNull() & F.col("arr_time").isNotNull()
                          & F.col("arr_delay_minutes").isNotNull())
    return legs


def typed_legs(spark: SparkSession, table_dir: str, start=PERIOD[0], end=PERIOD[1],
               fold_case: bool = False, require_values: bool = False) -> DataFrame:
    """Completed legs read from the typed flight table that
    :func:`write_flight_table` writes (partitioned by year and month).

    The month range is a predicate on the partition columns, so only the
    partitions of those months are listed and read: a one-year job on a
    table holding decades reads one year.  The result equals
    :func:`completed_legs` over the raw rows that ingest kept.
    """
    typed = filter_month_range(spark.read.parquet(table_dir), start, end)
    legs = filter_completed(typed).select(*LEG_COLUMNS)
    if fold_case:
        legs = upper_airports(legs)
    if require_values:
        legs = legs.where(F.col("dep_time").isNotNull() & F.col("arr_time").isNotNull()
                          & F.col("arr_delay_minutes").isNotNull())
    return legs


# ---------------------------------------------------------------------------
# Connections
# ---------------------------------------------------------------------------

def ord_jfk_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-day ORD -> X -> JFK pairs, June 2007 to May 2008, with both legs
    and their summed arrival delay (exact airport codes, direct legs allowed)."""
    return two_leg_join(completed_legs(raw_flights(spark, base_dir)), ORIGIN, DEST)


def ord_jfk_connection_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: pairs, delay_sum and average_delay of the ORD -> JFK
    connections, totalled without enumerating the pairs."""
    legs = completed_legs(raw_flights(spark, base_dir))
    return connection_delay_totals(legs, ORIGIN, DEST)


def connection_delay_by_hub(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per connecting airport: pairs, delay_sum and average_delay."""
    legs = completed_legs(raw_flights(spark, base_dir))
    return connection_delay_totals(legs, ORIGIN, DEST, group_by="hub")


def connection_delay_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per travel year and month: pairs, delay_sum and average_delay."""
    legs = completed_legs(raw_flights(spark, base_dir))
    return connection_delay_totals(legs, ORIGIN, DEST, group_by="month")


def connection_delay_by_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airline flying the second leg: pairs, delay_sum and average_delay."""
    legs = completed_legs(raw_flights(spark, base_dir), more=("airline_id",))
    return connection_delay_totals(legs, ORIGIN, DEST, group_by="airline")


def ord_jfk_connections_1988(spark: SparkSession, base_dir: str) -> DataFrame:
    """ORD -> X -> JFK pairs of April to December 1988, legs only."""
    legs = completed_legs(raw_flights(spark, base_dir), *PERIOD_1988)
    return two_leg_join(legs, ORIGIN, DEST, with_total=False)


def strict_connections_dec_jan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indirect ORD -> X -> JFK pairs of December 2007 and January 2008.

    Airport codes are upper-cased, neither leg may be the direct route, and
    legs without times or delay are quarantined rather than paired.
    """
    legs = completed_legs(route_rows(spark, base_dir), *PERIOD_DEC_JAN,
                          fold_case=True, require_values=True)
    return two_leg_join(legs, ORIGIN, DEST, strict=True)


def connection_candidates(spark: SparkSession, legs: DataFrame) -> DataFrame:
    """The legs that can take part in an ORIGIN -> X -> DEST pair, stored once.

    The truncated totals read their legs in four branches; storing the
    candidates (a small share of all flights) lets every branch scan them
    instead of parsing the raw table four times.
    """
    return materialized(spark, legs.where((F.col("origin") == ORIGIN) | (F.col("dest") == DEST)))


def strict_connection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """pairs, truncated delay_sum and real average of the strict pairs,
    totalled without enumerating pairs of whole-minute delays."""
    legs = completed_legs(route_rows(spark, base_dir), *PERIOD_DEC_JAN,
                          fold_case=True, require_values=True)
    totals = connection_truncated_totals(connection_candidates(spark, legs), ORIGIN, DEST,
                                         strict=True)
    return truncated_summary(totals, "truncated")


def connections_integer_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper-cased ORD -> X -> JFK pairs of June 2007 to May 2008 with direct
    legs allowed and incomplete legs quarantined."""
    legs = completed_legs(route_rows(spark, base_dir), fold_case=True, require_values=True)
    return two_leg_join(legs, ORIGIN, DEST)


def connections_integer_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """pairs, truncated delay_sum and integer average_delay of those pairs,
    totalled without enumerating pairs of whole-minute delays."""
    legs = completed_legs(route_rows(spark, base_dir), fold_case=True, require_values=True)
    totals = connection_truncated_totals(connection_candidates(spark, legs), ORIGIN, DEST)
    return truncated_summary(totals, "integer")


def scheduled_flights(raw: DataFrame) -> DataFrame:
    """Flights whose date, schedule and flags can be read, with upper-cased
    airports.  Actual times are null unless the flight ran to its destination."""
    cancelled, diverted = parse_truncated_int("cancelled"), parse_truncated_int("diverted")
    ran = (cancelled != 1) & (diverted != 1)
    typed = raw.select(
        parse_iso_date("flight_date").alias("flight_date"), F.upper("origin").alias("origin"), F.upper("dest").alias("dest"),
        parse_int("crs_dep_time").alias("planned_dep"), parse_int("crs_arr_time").alias("planned_arr"),
        ran.alias("ran"), F.when(ran, parse_long("dep_time")).alias("dep_time"), F.when(ran, parse_long("arr_time")).alias("arr_time"))
    return typed.dropna(subset=["flight_date", "origin", "dest", "planned_dep", "planned_arr", "ran"]).drop("ran")


def missed_connections_by_hub(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year and connecting airport: same-day connections the schedule
    offered, and how many of them broke.

    A connection leads from one airport over the hub to another one.  Pairs of
    flights are counted without being formed.
    """
    flights = materialized(spark, scheduled_flights(raw_flights(spark, base_dir)))

    def side(hub: str, other: str, planned: str, actual: str) -> DataFrame:
        return flights.select(
            "flight_date", F.col(hub).alias("hub"), F.col(other).alias("other"),
            F.col(planned).alias("planned"), F.col(actual).alias("actual"), F.lit(1).alias("n"))

    arrivals = side("dest", "origin", "planned_arr", "arr_time")
    departures = side("origin", "dest", "planned_dep", "dep_time")
    totals = ordered_pair_counts(
        arrivals, departures, ["flight_date", "hub"], ["planned", "actual"], apart="other",
        by_first_time="offered", sum_by=[F.year("flight_date").alias("year"), F.col("hub")])
    missed = F.col("offered") - F.col("pairs")
    return totals.select("year", "hub", F.col("offered").alias("planned"), missed.alias("missed"),
                         (missed / F.col("offered")).alias("missed_share"))


def route_reliability_report(spark: SparkSession, base_dir: str, late_from: int = 15) -> DataFrame:
    """Per year and route: flights, how many were cancelled, diverted,
    completed or late, and the mean delay and minutes by cause of those completed."""
    causes = ("carrier", "weather", "nas", "security", "late_aircraft")
    columns = ("year", "month", "flight_date", "origin", "dest", "cancelled", "diverted", "arr_delay_minutes",
               *[f"{cause}_delay" for cause in causes])
    flights = upper_airports(with_keys(typed_flights(raw_flights(spark, base_dir), columns)))
    completed = is_completed()
    minutes = [F.coalesce(F.sum(F.when(completed, F.col(f"{cause}_delay"))), F.lit(0)).alias(f"{cause}_minutes") for cause in causes]
    return flights.groupBy("year", "origin", "dest").agg(
        F.count("*").alias("flights"), F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("diverted") == 1).alias("diverted"), F.count_if(completed).alias("completed"),
        F.count_if(completed & (F.col("arr_delay_minutes") >= late_from)).alias("late"),
        F.avg(F.when(completed, F.col("arr_delay_minutes"))).alias("mean_delay"), *minutes)


def _leg_text(prefix: str):
    return delimited_line([F.col(f"{prefix}_{c}") for c in LEG_COLUMNS], ",")


def pair_text(pairs: DataFrame) -> DataFrame:
    """One text line per pair: leg 1 fields ' ---> ' leg 2 fields, a tab, the total."""
    line = F.concat(_leg_text("leg1"), F.lit(" ---> "), _leg_text("leg2"),
                    F.lit("\t"), F.coalesce(F.col("total_delay").cast("string"), F.lit("")))
    return pairs.select(line.alias("value"))


def write_connection_report(pairs: DataFrame, out_dir: str) -> dict:
    """Write the pairs as comma-separated text (nulls as empty fields) to
    ``out_dir/pairs`` and the mean of the non-null summed delays to
    ``out_dir/avg``, both from one pass over the pairs."""
    total = (F.col("total_delay") if "total_delay" in pairs.columns else
             F.col("leg1_arr_delay_minutes") + F.col("leg2_arr_delay_minutes"))
    observed, obs = observe_totals(pairs, "connection_totals", pairs=F.count(F.lit(1)),
                                   delay_sum=F.sum(total), average_delay=F.avg(total))
    write_delimited(observed, os.path.join(out_dir, "pairs"), sep=",",
                    cols=[c for c in pairs.columns])
    metrics = obs.get
    spark = pairs.sparkSession
    summary = spark.createDataFrame([(metrics["average_delay"],)], "average_delay double")
    write_single_row(summary, os.path.join(out_dir, "avg"))
    return metrics


def strict_quarantine(raw: DataFrame, start, end, origin=ORIGIN, dest=DEST,
                      strict: bool = True) -> DataFrame:
    """Rows the strict connection jobs reject, with the reason.

    Unparsable keys and flags are rejected everywhere; missing times or
    delays only on rows that would be selected as a leg.
    """
    flagged = flag_flight_errors(raw)
    year, month = parse_int("year"), parse_int("month")
    in_range = F.coalesce(in_month_range(year, month, start, end), F.lit(False))
    o, d = F.upper("origin"), F.upper("dest")
    first = (o == origin) & ((d != dest) if strict else F.lit(True))
    second = (d == dest) & ((o != origin) if strict else F.lit(True))
    selected = in_range & (first | second)
    missing = F.col("reason").isin(MISSING_TIME, MISSING_DELAY)
    return flagged.where(F.col("reason").isNotNull() & (~missing | selected))


def write_strict_connections(spark: SparkSession, base_dir: str, out_dir: str,
                             integer_average: bool = False) -> dict:
    """Run a strict connection job end to end.

    Writes the rejected rows with their reason to ``out_dir/quarantine``,
    each pair as one text line to ``out_dir/pairs``, and the pair count,
    truncated delay sum and average (real, or integer with
    ``integer_average``) to ``out_dir/summary`` - totals observed while the
    pairs are written.
    """
    raw = raw_flights(spark, base_dir)
    if integer_average:
        pairs, period = connections_integer_pairs(spark, base_dir), PERIOD
        quarantine = strict_quarantine(raw, *period, strict=False)
    else:
        pairs, period = strict_connections_dec_jan(spark, base_dir), PERIOD_DEC_JAN
        quarantine = strict_quarantine(raw, *period, strict=True)
    quarantine.write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    observed, obs = observe_totals(pairs, "strict_totals", pairs=F.count(F.lit(1)),
                                   delay_sum=F.sum(F.col("total_delay").cast("long")))
    pair_text(observed).write.mode("errorifexists").text(os.path.join(out_dir, "pairs"))
    m = obs.get
    n, s = m["pairs"], m["delay_sum"]
    if integer_average:
        # integer division truncated toward zero
        avg = (abs(s) // n) * (1 if s >= 0 else -1) if n and s is not None else None
        schema = "pairs long, delay_sum long, average_delay long"
    else:
        avg = (s / n) if n and s is not None else None
        schema = "pairs long, delay_sum long, average_delay double"
    summary = spark.createDataFrame([(n, s, avg)], schema)
    write_single_row(summary, os.path.join(out_dir, "summary"))
    return {"pairs": n, "delay_sum": s, "average_delay": avg}


# ---------------------------------------------------------------------------
# Validation and ingest
# ---------------------------------------------------------------------------

def flight_record_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row the strict policy rejects, unchanged, with its reason."""
    flagged = flag_flight_errors(raw_flights(spark, base_dir))
    return flagged.where(F.col("reason").isNotNull())


def write_flight_quarantine(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Store the rejected rows and their reasons in a quarantine folder."""
    flight_record_quarantine(spark, base_dir).write.mode("errorifexists").parquet(out_dir)


def with_keys(typed: DataFrame) -> DataFrame:
    """Typed flights whose year, month and date were readable (header rows are not)."""
    return typed.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                       & F.col("flight_date").isNotNull())


def keyed_flight_records(raw: DataFrame) -> DataFrame:
    """Raw text flights typed to the declared schema; rows whose year, month
    or date do not parse (header rows among them) are dropped."""
    return with_keys(typed_flights(raw))


def ingest_flight_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows of the raw flight table typed (see :func:`keyed_flight_records`)."""
    return keyed_flight_records(raw_flights(spark, base_dir))


def ingest_flight_csv(spark: SparkSession, csv_path: str, header: bool = False) -> DataFrame:
    """Typed flights straight from quoted CSV files in the 55-column layout.

    The files are split by Spark like any text input, so the work spreads
    over tasks however large they are.  Header rows inside the files are
    data rows to the reader and fall to the key rule of
    :func:`keyed_flight_records`, as in the raw table.
    """
    return keyed_flight_records(read_flights_csv(spark, csv_path, header))


def write_flight_table(df: DataFrame, out_dir: str, mode: str = "errorifexists",
                       max_records_per_file: int = 5_000_000) -> None:
    """Write typed flights as a table partitioned by year and month.

    The rows of a month are brought together first, so the number of files
    follows the data and not months times tasks; adaptive execution splits a
    large month over several tasks.  ``max_records_per_file`` caps file sizes.
    """
    (df.hint("rebalance", "year", "month").write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("year", "month").parquet(out_dir))


def completed_flight_legs(spark: SparkSession, base_dir: str, start=PERIOD[0],
                          end=PERIOD[1]) -> DataFrame:
    """Completed flights of a month range with the eleven itinerary fields."""
    return completed_legs(raw_flights(spark, base_dir), start, end)


def flights_on_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed legs leaving ORD or reaching JFK, marked by side."""
    legs = completed_legs(raw_flights(spark, base_dir))
    return filter_route(legs, ORIGIN, DEST)


# ---------------------------------------------------------------------------
# Monthly delay profiles
# ---------------------------------------------------------------------------

def valid_for_year(raw: DataFrame, year: int | None = PROFILE_YEAR) -> DataFrame:
    """Parsed (airline_id, month, arr_delay_minutes) of the rows valid for
    the monthly jobs: the given year (any parsable year when None, and then
    the year is kept as a column), both flags numbers not 1, and parsable
    airline, month, departure time and delay."""
    cancelled, diverted = parse_truncated_int("cancelled"), parse_truncated_int("diverted")
    typed = raw.select(
        parse_int("year").alias("year"), cancelled.alias("cancelled"),
        diverted.alias("diverted"), parse_long("airline_id").alias("airline_id"),
        parse_int("month").alias("month"), parse_long("dep_time").alias("dep_time"),
        parse_double("arr_delay_minutes").alias("arr_delay_minutes"))
    in_year = F.col("year").isNotNull() if year is None else F.col("year") == year
    valid = typed.where(in_year & is_completed()
                        & F.col("airline_id").isNotNull() & F.col("month").isNotNull()
                        & F.col("dep_time").isNotNull()
                        & F.col("arr_delay_minutes").isNotNull())
    keys = ["airline_id", "year", "month"] if year is None else ["airline_id", "month"]
    return valid.select(*keys, "arr_delay_minutes")


def airline_monthly_average_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded (half up) mean arrival delay per airline and month of 2008."""
    return monthly_average(valid_for_year(raw_flights(spark, base_dir)))


def airline_monthly_delay_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded (half up) mean arrival delay of completed flights per airline,
    year and month over every year in the table."""
    valid = valid_for_year(raw_flights(spark, base_dir), None)
    return (valid.where(F.col("month").between(1, 12))
            .groupBy("airline_id", "year", "month")
            .agg(round_half_up(F.avg("arr_delay_minutes")).cast("int").alias("avg_delay")))


def airline_monthly_profile_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airline, its twelve 2008 monthly values in order, 0 for gaps."""
    return monthly_profile(airline_monthly_average_delay(spark, base_dir))


def airline_monthly_profile_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airline, columns m01..m12 of its 2008 monthly values, 0 for gaps."""
    return monthly_wide(airline_monthly_average_delay(spark, base_dir))


def airline_monthly_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airline, the twelve-month profile as '(1, v), (2, v), ... ' text."""
    profile = airline_monthly_profile_array(spark, base_dir)
    return profile.select("airline_id", profile_text("months").alias("profile"))


def write_airline_profiles(profiles: DataFrame, out_dir: str, outputs: int = 10) -> None:
    """Tab-separated ``airline_id, profile`` lines, airline routed to output
    ``airline_id mod outputs``, each output sorted by airline."""
    write_routed_sorted(profiles, out_dir, route=F.pmod(F.col("airline_id"), F.lit(outputs)),
                        order_by=["airline_id"],
                        text=delimited_line(["airline_id", "profile"], "\t"))


def flights_by_airline_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid 2008 rows (airline_id, month, arr_delay_minutes)."""
    return valid_for_year(raw_flights(spark, base_dir))


def write_flights_by_airline(df: DataFrame, out_dir: str) -> None:
    """Each airline's rows in one output folder, ordered by month.

    The spread key lets one very large airline-month be split over tasks.
    """
    write_grouped_sorted(df, out_dir, "airline_id", ["month"],
                         spread=F.xxhash64("arr_delay_minutes", F.monotonically_increasing_id()))
