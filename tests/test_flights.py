"""Flight jobs on small hand-built tables and on the shared test tables."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from comparing import plan_text, sorted_rows
from tallyloom.operators.aggregates import itinerary_summary, monthly_average, monthly_profile
from tallyloom.operators.joins import connection_delay_totals, two_leg_join
from tallyloom.plans import flights
from tallyloom.sources.flights import FLIGHT_COLUMNS, flag_flight_errors, typed_flights

LEG_HEADER = ("flight_num", "flight_date", "origin", "dest", "dep_time", "arr_time",
              "arr_delay_minutes", "cancelled", "diverted")

# Two-leg case: flights 1 and 3 do not connect (equal times), flight 4
# lands after midnight and still connects, 5 is cancelled, 6 diverted,
# 7 is another day, 8 is a direct ORD-JFK flight, 9 a JFK self-loop,
# 10 and 11 fall outside the period.
TWO_LEG_ROWS = [
    ("1", "2008-01-05", "ORD", "ATL", "700", "1000", "10.5", "0", "0"),
    ("2", "2008-01-05", "ATL", "JFK", "1100", "1300", "5.0", "0", "0"),
    ("3", "2008-01-05", "ATL", "JFK", "1000", "1200", "7.0", "0", "0"),
    ("4", "2008-01-05", "ORD", "ATL", "2200", "30", "20.0", "0", "0"),
    ("5", "2008-01-05", "ATL", "JFK", None, None, None, "1", "0"),
    ("6", "2008-01-05", "ATL", "JFK", "1500", None, None, "0", "1"),
    ("7", "2008-01-06", "ATL", "JFK", "1100", "1300", "9.0", "0", "0"),
    ("8", "2008-01-05", "ORD", "JFK", "800", "1100", "1.0", "0", "0"),
    ("9", "2008-01-05", "JFK", "JFK", "1200", "1230", "2.0", "0", "0"),
    ("10", "2008-06-01", "ORD", "ATL", "700", "1000", "4.0", "0", "0"),
    ("11", "2008-06-01", "ATL", "JFK", "1100", "1300", "4.0", "0", "0"),
]


def raw_flights(spark, rows, header=LEG_HEADER, derive_year_month=True):
    """A raw text flight table: the given fields, the other columns null."""
    records = []
    for row in rows:
        rec = dict.fromkeys(FLIGHT_COLUMNS)
        rec.update(zip(header, row))
        if derive_year_month and rec.get("flight_date") and "year" not in header:
            rec["year"], rec["month"] = rec["flight_date"][:4], str(int(rec["flight_date"][5:7]))
        records.append(tuple(rec[c] for c in FLIGHT_COLUMNS))
    schema = ", ".join(f"{c} string" for c in FLIGHT_COLUMNS)
    return spark.createDataFrame(records, schema)


def legs_of(spark, rows, **kw):
    return flights.completed_legs(raw_flights(spark, rows), **kw)


def pair_ids(pairs):
    return sorted((r.leg1_flight_num, r.leg2_flight_num, r.total_delay) for r in pairs.collect())


def test_two_leg_join_direct_allowed(spark):
    pairs = two_leg_join(legs_of(spark, TWO_LEG_ROWS), "ORD", "JFK")
    assert pair_ids(pairs) == [("1", "2", 15.5), ("4", "2", 25.0), ("4", "3", 27.0),
                               ("8", "9", 3.0)]


def test_two_leg_join_strict(spark):
    pairs = two_leg_join(legs_of(spark, TWO_LEG_ROWS), "ORD", "JFK", strict=True)
    assert pair_ids(pairs) == [("1", "2", 15.5), ("4", "2", 25.0), ("4", "3", 27.0)]


@pytest.mark.parametrize("strict, mode, expected", [
    (True, "exact", (3, 67.5, 22.5)),
    (True, "truncated", (3, 67, 67 / 3)),
    (True, "integer", (3, 67, 22)),
    (False, "exact", (4, 70.5, 17.625)),
    (False, "truncated", (4, 70, 17.5)),
    (False, "integer", (4, 70, 17)),
])
def test_itinerary_summary_modes(spark, strict, mode, expected):
    pairs = two_leg_join(legs_of(spark, TWO_LEG_ROWS), "ORD", "JFK", strict=strict)
    row = itinerary_summary(pairs, mode).collect()[0]
    assert (row.pairs, row.delay_sum) == expected[:2]
    assert row.average_delay == pytest.approx(expected[2])


def test_summary_without_pairs(spark):
    empty = two_leg_join(legs_of(spark, TWO_LEG_ROWS[9:]), "ORD", "JFK")
    for mode in ("exact", "truncated", "integer"):
        row = itinerary_summary(empty, mode).collect()[0]
        assert (row.pairs, row.delay_sum, row.average_delay) == (0, None, None)
    totals = connection_delay_totals(legs_of(spark, TWO_LEG_ROWS[9:]), "ORD", "JFK").collect()
    assert [tuple(r) for r in totals] == [(0, None, None)]


def test_pair_free_totals_on_hand_rows(spark):
    legs = legs_of(spark, TWO_LEG_ROWS)
    row = connection_delay_totals(legs, "ORD", "JFK").collect()[0]
    assert (row.pairs, row.delay_sum, row.average_delay) == (4, 70.5, 17.625)
    by_hub = {r.hub: (r.pairs, r.delay_sum) for r in
              connection_delay_totals(legs, "ORD", "JFK", group_by="hub").collect()}
    assert by_hub == {"ATL": (3, 67.5), "JFK": (1, 3.0)}


def test_pair_free_totals_count_null_delays_as_pairs(spark):
    rows = [("1", "2008-01-05", "ORD", "ATL", "700", "1000", None, "0", "0"),
            ("2", "2008-01-05", "ATL", "JFK", "1100", "1300", "5.0", "0", "0"),
            ("3", "2008-01-05", "ORD", "ATL", "700", "900", "1.0", "0", "0")]
    legs = legs_of(spark, rows)
    row = connection_delay_totals(legs, "ORD", "JFK").collect()[0]
    brute = itinerary_summary(two_leg_join(legs, "ORD", "JFK"), "exact").collect()[0]
    assert tuple(row) == tuple(brute) == (2, 6.0, 6.0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("group_by", [None, "hub", "month"])
def test_pair_free_totals_equal_enumerated_pairs(spark, data_root, folder, group_by):
    base = os.path.join(data_root, folder)
    legs = flights.completed_legs(flights.raw_flights(spark, base))
    fast = connection_delay_totals(legs, "ORD", "JFK", group_by=group_by)
    pairs = two_leg_join(legs, "ORD", "JFK")
    keys = {None: [], "hub": [F.col("leg1_dest").alias("hub")],
            "month": [F.year("leg1_flight_date").alias("year"),
                      F.month("leg1_flight_date").alias("month")]}[group_by]
    slow = pairs.groupBy(*keys).agg(F.count("*").alias("pairs"),
                                    F.sum("total_delay").alias("delay_sum"),
                                    F.avg("total_delay").alias("average_delay"))
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.collect()))


def test_connection_report_round_trip(spark, scratch_dir):
    rows = TWO_LEG_ROWS + [("12", "2008-01-05", "ORD", "ATL", "600", "700", None, "0", "0")]
    pairs = two_leg_join(legs_of(spark, rows), "ORD", "JFK")
    metrics = flights.write_connection_report(pairs, scratch_dir)
    lines = [r.value for r in spark.read.text(os.path.join(scratch_dir, "pairs")).collect()]
    assert len(lines) == 6
    assert all(len(line.split(",")) == 23 for line in lines)
    null_total = [line for line in lines if line.startswith("12,")]
    assert len(null_total) == 2 and all(line.endswith(",") for line in null_total)
    avg = spark.read.text(os.path.join(scratch_dir, "avg")).collect()
    assert float(avg[0].value) == pytest.approx(17.625) == metrics["average_delay"]


def test_strict_job_quarantines_and_reports(spark, scratch_dir, tmp_path):
    # made-up rows: a header row, an unparsable flag and a leg without times
    rows = TWO_LEG_ROWS + [
        ("FlightNum", "FlightDate", "Origin", "Dest", "DepTime", "ArrTime",
         "ArrDelayMinutes", "Cancelled", "Diverted"),
        ("20", "2008-01-05", "ord", "ATL", "650", "900", "1.0", "x", "0"),
        ("21", "2008-01-05", "ord", "ATL", None, "900", "1.0", "0.00", "0.00"),
    ]
    raw = raw_flights(spark, rows, derive_year_month=False).withColumn(
        "year", F.when(F.col("flight_num") == "FlightNum", "Year")
        .otherwise(F.substring("flight_date", 1, 4))).withColumn(
        "month", F.when(F.col("flight_num") == "FlightNum", "Month")
        .otherwise(F.substring("flight_date", 6, 2)))
    base = str(tmp_path)
    raw.write.parquet(os.path.join(base, "flights.parquet"))
    summary = flights.write_strict_connections(spark, base, scratch_dir)
    assert summary == {"pairs": 3, "delay_sum": 67, "average_delay": pytest.approx(67 / 3)}
    reasons = sorted((r.flight_num, r.reason) for r in
                     spark.read.parquet(os.path.join(scratch_dir, "quarantine")).collect())
    assert reasons == [("20", "unparsable_flag"), ("21", "missing_time"),
                       ("FlightNum", "unparsable_key")]
    text = [r.value for r in spark.read.text(os.path.join(scratch_dir, "pairs")).collect()]
    assert len(text) == 3 and all(" ---> " in line for line in text)


def test_rejection_reasons_in_order(spark):
    header = ("year", "month", "flight_date", "cancelled", "diverted", "dep_time", "arr_time",
              "arr_delay_minutes")
    rows = [("Year", "Month", "FlightDate", "Cancelled", "Diverted", "DepTime", "ArrTime", "x"),
            ("2008", "1", "2008-02-30", "0", "0", "1", "2", "3"),
            ("2008", "1", "2008-01-02", "", "0", "1", "2", "3"),
            ("2008", "1", "2008-01-02", "0.00", "0", "12a", "2", "3"),
            ("2008", "1", "2008-01-02", "0.00", "0", "1", "2", None),
            ("2008", "1", "2008-01-02", "1.00", "0", None, None, None),
            ("2008", "01", "2008-01-02", "0", "0.00", "0030", "0100", "0.00")]
    flagged = flag_flight_errors(raw_flights(spark, rows, header, derive_year_month=False))
    assert [r.reason for r in flagged.collect()] == [
        "unparsable_key", "unparsable_key", "unparsable_flag", "missing_time",
        "missing_delay", None, None]


def test_typed_ingest_casts(spark):
    header = ("year", "month", "flight_date", "dep_time", "cancelled", "taxi_out",
              "dep_delay", "origin_city_name", "distance_group")
    rows = [("2008", "01", "2008-01-02", "0030", "1.00", "12.00", "-3.00", "Chicago, IL", "07"),
            ("2008", "1", "2008-01-02", "", "abc", None, "1e1", " x ", "7.5")]
    typed = typed_flights(raw_flights(spark, rows, header, derive_year_month=False))
    a, b = typed.collect()
    assert (a.year, a.month, a.dep_time, a.cancelled, a.taxi_out, a.dep_delay,
            a.origin_city_name, a.distance_group) == (2008, 1, 30, 1, 12, -3.0, "Chicago, IL", 7)
    assert (b.dep_time, b.cancelled, b.taxi_out, b.dep_delay, b.origin_city_name,
            b.distance_group) == (None, None, None, 10.0, " x ", None)
    assert dict(typed.dtypes)["flight_date"] == "date"


MONTHLY_HEADER = ("year", "month", "airline_id", "dep_time", "arr_delay_minutes",
                  "cancelled", "diverted")


def test_monthly_rounding_and_profile(spark):
    rows = [("2008", "1", "19001", "700", "2.00", "0.00", "0.00"),
            ("2008", "1", "19001", "701", "3.00", "0", "0"),
            ("2008", "2", "19001", "702", "5.00", "1.00", "0"),
            ("2008", "3", "19001", "703", "10.00", "0", "0"),
            ("2008", "4", "19001", "704", "-2.00", "0", "0"),
            ("2008", "4", "19001", "705", "-3.00", "0", "0"),
            ("2008", "5", "19001", None, "8.00", "0", "0"),
            ("2008", "13", "19001", "706", "8.00", "0", "0"),
            ("2007", "6", "19001", "707", "8.00", "0", "0"),
            ("2008", "1", "19002", "708", "1.00", "1", "0")]
    raw = raw_flights(spark, rows, MONTHLY_HEADER, derive_year_month=False)
    monthly = monthly_average(flights.valid_for_year(raw))
    assert sorted(map(tuple, monthly.collect())) == [(19001, 1, 3), (19001, 3, 10),
                                                     (19001, 4, -2)]
    profile = monthly_profile(monthly).collect()
    assert len(profile) == 1
    months = [(e.month, e.avg_delay) for e in profile[0].months]
    assert months == [(1, 3), (2, 0), (3, 10), (4, -2)] + [(m, 0) for m in range(5, 13)]


def test_profile_text_and_routed_outputs(spark, sf_small, out_dir):
    profiles = flights.airline_monthly_delay_profile(spark, sf_small)
    rows = profiles.collect()
    assert rows and all(r.profile.startswith("(1, ") and r.profile.endswith("(12, "
                        + r.profile.split("(12, ")[1]) for r in rows)
    assert all(r.profile.endswith("), ") and r.profile.count("), ") == 12 for r in rows)
    flights.write_airline_profiles(profiles, out_dir)
    seen = 0
    for folder in sorted(glob.glob(os.path.join(out_dir, "route=*"))):
        route = int(folder.split("=")[1])
        ids = []
        for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
            ids += [int(line.split("\t")[0]) for line in open(part, encoding="utf-8")]
        assert ids == sorted(ids) and all(i % 10 == route for i in ids)
        seen += len(ids)
    assert seen == len(rows)


def test_flights_by_airline_written_in_month_order(spark, sf_small, out_dir):
    df = flights.flights_by_airline_sorted(spark, sf_small)
    flights.write_flights_by_airline(df, out_dir)
    total = 0
    for folder in glob.glob(os.path.join(out_dir, "airline_id=*")):
        months = []
        for part in sorted(glob.glob(os.path.join(folder, "part-*.parquet"))):
            months += [r.month for r in spark.read.parquet(part).collect()]
        assert months == sorted(months)
        total += len(months)
    assert total == df.count()


def test_flight_table_partitioned_round_trip(spark, sf_small, out_dir):
    df = flights.ingest_flight_records(spark, sf_small)
    flights.write_flight_table(df, out_dir)
    back = spark.read.parquet(out_dir).select(*FLIGHT_COLUMNS)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert glob.glob(os.path.join(out_dir, "year=*", "month=*"))


def test_connection_plan_pushes_filters_and_has_no_python(spark, sf_small):
    plan = plan_text(flights.ord_jfk_connections(spark, sf_small))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("EqualTo(origin,ORD)" in line for line in pushed)
    assert any("EqualTo(dest,JFK)" in line for line in pushed)
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_typed_table_legs_prune_months(spark, sf_mid, scratch_dir):
    table = os.path.join(scratch_dir, "flights_typed")
    flights.write_flight_table(flights.ingest_flight_records(spark, sf_mid), table)
    legs = flights.typed_legs(spark, table)
    raw_legs = flights.completed_legs(flights.raw_flights(spark, sf_mid))
    assert sorted_rows(legs.collect()) == sorted_rows(raw_legs.collect())
    plan = plan_text(legs)
    scan = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert scan and "year" in scan[0] and "month" in scan[0]
    fast = connection_delay_totals(legs, "ORD", "JFK").collect()
    assert fast == connection_delay_totals(raw_legs, "ORD", "JFK").collect()


@pytest.mark.parametrize("strict", [True, False])
def test_truncated_totals_equal_enumerated_pairs(spark, strict):
    from tallyloom.operators.joins import connection_truncated_totals
    # fractional delays on both sides, whole ones, and a repeated leg
    rows = TWO_LEG_ROWS + [
        ("13", "2008-01-05", "ORD", "ATL", "600", "640", "0.75", "0", "0"),
        ("14", "2008-01-05", "ATL", "JFK", "1400", "1600", "2.5", "0", "0"),
        ("15", "2008-01-05", "ORD", "ATL", "500", "530", "3.0", "0", "0"),
        ("15", "2008-01-05", "ORD", "ATL", "500", "530", "3.0", "0", "0"),
    ]
    legs = legs_of(spark, rows, require_values=True)
    fast = connection_truncated_totals(legs, "ORD", "JFK", strict=strict).collect()[0]
    slow = itinerary_summary(two_leg_join(legs, "ORD", "JFK", strict=strict), "truncated") \
        .collect()[0]
    assert (fast.pairs, fast.delay_sum) == (slow.pairs, slow.delay_sum)
    assert fast.pairs > 4


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_truncated_totals_on_tables(spark, data_root, folder):
    from tallyloom.operators.joins import connection_truncated_totals
    base = os.path.join(data_root, folder)
    legs = flights.completed_legs(flights.raw_flights(spark, base), fold_case=True,
                                  require_values=True)
    fast = connection_truncated_totals(legs, "ORD", "JFK").collect()[0]
    slow = itinerary_summary(two_leg_join(legs, "ORD", "JFK"), "integer").collect()[0]
    assert (fast.pairs, fast.delay_sum) == (slow.pairs, slow.delay_sum)


def test_stored_candidates_keep_rows_and_end_lineage(spark, sf_small):
    legs = flights.completed_legs(flights.raw_flights(spark, sf_small), fold_case=True)
    stored = flights.connection_candidates(spark, legs)
    plan = stored._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan.lower()
    want = legs.where("origin = 'ORD' OR dest = 'JFK'")
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0


def test_airline_totals_equal_the_enumerated_pairs(spark, sf_mid):
    from comparing import assert_same_rows
    from tallyloom.plans import flights_sql
    assert assert_same_rows(flights.connection_delay_by_airline(spark, sf_mid),
                            flights_sql.CONNECTION_DELAY_BY_AIRLINE, sf_mid, ["flights"]) > 0
