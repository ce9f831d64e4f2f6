"""Every job of the command-line runner builds and writes its outputs."""

from __future__ import annotations

import os

import pytest

from tallyloom import cli


# Jobs whose input is not the folder of Parquet tables; tested on their own.
OWN_INPUT = {"ingest_flight_csv", "sort_record_file", "text_file_word_index"}


@pytest.mark.parametrize("job", sorted(set({**cli.JOBS, **cli.STREAMING_JOBS}) - OWN_INPUT))
def test_job_writes_output(spark, sf_small, scratch_dir, job):
    out = os.path.join(scratch_dir, job)
    assert cli.main([job, sf_small, out]) == 0
    written = [f for _, _, files in os.walk(out) for f in files if not f.startswith((".", "_"))]
    assert written


def test_list(capsys):
    assert cli.main(["--list"]) == 0
    assert "word_count" in capsys.readouterr().out.split()


def test_csv_ingest_job_writes_month_partitions(spark, scratch_dir):
    from tallyloom.sources.flights import FLIGHT_COLUMNS
    # made-up flights: a header row and two data rows in different months
    def row(**fields):
        return ",".join(f'"{fields[c]}"' if c in fields else "" for c in FLIGHT_COLUMNS)
    lines = [",".join(FLIGHT_COLUMNS),
             row(year="2008", month="1", flight_date="2008-01-05", flight_num="1"),
             row(year="2008", month="2", flight_date="2008-02-07", flight_num="2")]
    src = os.path.join(scratch_dir, "csv")
    os.makedirs(src)
    with open(os.path.join(src, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    out = os.path.join(scratch_dir, "table")
    assert cli.main(["ingest_flight_csv", src, out]) == 0
    back = spark.read.parquet(out)
    assert sorted((r.year, r.month, r.flight_num) for r in back.collect()) == [
        (2008, 1, "1"), (2008, 2, "2")]
    assert sorted(d for d in os.listdir(out) if d.startswith("year=")) == ["year=2008"]
