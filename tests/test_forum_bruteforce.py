"""Forum jobs without reference SQL, checked against plain-Python readings of
the same lines on the small and odd tables."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from test_forum import _python_unescape
from tallyloom.plans import flights, forum
from tallyloom.sources.xml_rows import COMMENT_FIELDS, POST_FIELDS

ATTR = re.compile(r'\s([^\s="/<>]+)="([^"]*)"')
FOLDERS = ["sf0.001", "odd"]


def data_lines(spark, base, table):
    rows = spark.read.parquet(os.path.join(base, f"{table}.parquet")).collect()
    return [r.line for r in rows if re.match(r"\s*<row ", r.line)]


def python_attrs(line):
    out = {}
    for name, value in ATTR.findall(line):
        out.setdefault(name, value)
    return out


def python_value(value, kind):
    if value is None:
        return None
    value = _python_unescape(value)
    if kind in ("int", "long"):
        return int(value) if re.fullmatch(r"\s*[+-]?\d+\s*", value) else None
    if kind == "timestamp":
        ok = re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?", value)
        return dt.datetime.fromisoformat(value[:26]).isoformat() if ok else None
    if kind == "tags":
        return tuple(re.findall(r"<([^<>]*)>", value))
    return value


def spark_value(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("table, job, fields", [
    ("comment_rows", forum.ingest_comment_rows, COMMENT_FIELDS),
    ("post_rows", forum.ingest_post_rows, POST_FIELDS),
])
def test_ingest_matches_python(spark, data_root, folder, table, job, fields):
    base = os.path.join(data_root, folder)
    want = sorted((tuple(python_value(python_attrs(x).get(a), k) for a, _, k in fields)
                   for x in data_lines(spark, base, table)), key=repr)
    got = sorted((tuple(spark_value(v) for v in r) for r in job(spark, base).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_attribute_maps_match_python(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = sorted((src, x, tuple(sorted(python_attrs(x).items())))
                  for src, table in (("users", "user_rows"), ("comments", "comment_rows"),
                                     ("posts", "post_rows"))
                  for x in data_lines(spark, base, table))
    got = sorted((r.source, r.line, tuple(sorted(r.attributes.items())))
                 for r in forum.xml_row_attributes(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_anonymized_lines_match_python(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = []
    for x in data_lines(spark, base, "comment_rows"):
        attrs = python_attrs(x)
        if not attrs:
            continue
        kept = {k: (v.split("T", 1)[0] if k == "CreationDate" else v)
                for k, v in attrs.items() if k not in ("Id", "UserId")}
        body = "".join(f'{k}="{kept[k]}" ' for k in sorted(kept, key=lambda s: s.encode()))
        want.append(f"<row {body}/>")
    got = [r.line for r in forum.anonymize_comments(spark, base).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_commenters_within_three_percent(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = {python_attrs(x).get("UserId") for x in data_lines(spark, base, "comment_rows")}
    exact.discard(None)
    est = forum.distinct_commenter_count_approx(spark, base).collect()[0].estimate
    assert abs(est - len(exact)) <= 0.03 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_array_matches_wide_profile(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    arrays = {r.airline_id: [(e.month, e.avg_delay) for e in r.months]
              for r in flights.airline_monthly_profile_array(spark, base).collect()}
    wide = {r.airline_id: [(m, r[f"m{m:02d}"]) for m in range(1, 13)]
            for r in flights.airline_monthly_profile_wide(spark, base).collect()}
    assert arrays == wide and arrays
