"""Readers: quoted flight CSV under each bad-record policy, text lines."""

from __future__ import annotations

import gzip
import os

import pytest

from tallyloom.sources.flights import FLIGHT_COLUMNS, read_flights, read_flights_csv
from tallyloom.sources.text import read_lines


def csv_row(**fields) -> str:
    values = [fields.get(c, "") for c in FLIGHT_COLUMNS]
    return ",".join(values)


@pytest.fixture()
def flight_csv(scratch_dir):
    # made-up records: a header, a quoted comma, a doubled quote, 0.00 flags,
    # a leading-zero time, a cancelled flight without times, a trailing
    # comma and a short row
    header = ",".join(FLIGHT_COLUMNS)
    good = csv_row(year="2008", month="1", flight_date="2008-01-05", flight_num="1",
                   origin="ORD", dest="ATL", origin_city_name='"Chicago, IL"',
                   dest_city_name='"Say ""hi"" GA"', dep_time="0705", arr_time="1000",
                   arr_delay_minutes="12.00", cancelled="0.00", diverted="0.00")
    cancelled = csv_row(year="2008", month="1", flight_date="2008-01-05", flight_num="2",
                        origin="ATL", dest="JFK", cancelled="1.00", diverted="0.00")
    trailing = csv_row(year="2008", month="2", flight_date="2008-02-01", flight_num="3",
                       dep_time="0030", arr_time="0100", arr_delay_minutes="0.00",
                       cancelled="0", diverted="0") + ","
    short = "2008,1,1,5,6,2008-01-05,AA,19805"
    path = os.path.join(scratch_dir, "flights.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, good, cancelled, trailing, short]) + "\n")
    return path


def test_csv_fields_and_null_policy(spark, flight_csv):
    raw = read_flights_csv(spark, flight_csv)
    rows = {r.flight_num: r for r in read_flights(raw, "null").collect()}
    assert len(rows) == 5
    one = rows["1"]
    assert (one.origin_city_name, one.dest_city_name, one.dep_time, one.cancelled,
            one.arr_delay_minutes) == ("Chicago, IL", 'Say "hi" GA', 705, 0, 12.0)
    assert rows["3"].dep_time == 30 and rows["3"].diverted == 0
    assert rows["flight_num"].year is None
    assert rows[None].airline_id == 19805 and rows[None].dep_time is None


def test_csv_skip_and_fail_policies(spark, flight_csv):
    raw = read_flights_csv(spark, flight_csv)
    kept = sorted(r.flight_num for r in read_flights(raw, "skip").collect())
    assert kept == ["1", "2", "3"]
    with pytest.raises(Exception, match="rejected flight record"):
        read_flights(raw, "fail").collect()
    assert read_flights(raw.where("flight_num in ('1', '2')"), "fail").count() == 2


def test_csv_ingest_drops_only_rows_without_a_key(spark, flight_csv):
    from tallyloom.plans.flights import ingest_flight_csv
    rows = {r.flight_num: r for r in ingest_flight_csv(spark, flight_csv).collect()}
    assert sorted(rows, key=str) == ["1", "2", "3", None]
    assert rows[None].flight_date.isoformat() == "2008-01-05"
    assert rows["2"].cancelled == 1 and rows["2"].dep_time is None


def test_read_plain_and_gzip_lines(spark, scratch_dir):
    plain = os.path.join(scratch_dir, "a.txt")
    packed = os.path.join(scratch_dir, "b.txt.gz")
    with open(plain, "w", encoding="utf-8") as fh:
        fh.write("one\ntwo words\n\n")
    with gzip.open(packed, "wt", encoding="utf-8") as fh:
        fh.write("three\n")
    lines = sorted(r.line for r in read_lines(spark, [plain, packed]).collect())
    assert lines == ["", "one", "three", "two words"]
