"""Broken references and returning members, against records read one by one."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from test_forum_bruteforce import data_lines, python_attrs, python_value
from test_threads import write_dump
from tallyloom.plans.dump_reports import forum_broken_references, user_retention_by_cohort
from tallyloom.sources.xml_rows import COMMENT_FIELDS, POST_FIELDS, USER_FIELDS

# A made-up dump: post 3 answers a post that is no question, post 1 accepts an answer to another question.
DUMP = {
    "user_rows": ['  <row Id="1" CreationDate="2010-01-31T23:59:59.000" />', '  <row Id="1" CreationDate="2010-03-01T00:00:00.000" />',
                  '  <row Id="2" CreationDate="2010-01-01T00:00:00.000" />', '  <row Id="3" CreationDate="2011-01-01T00:00:00.000" />', '  <row Id="4" />'],
    "post_rows": ['  <row Id="1" PostTypeId="1" AcceptedAnswerId="5" OwnerUserId="1" CreationDate="2010-02-01T00:00:00.000" />',
                  '  <row Id="2" PostTypeId="2" ParentId="1" OwnerUserId="9" CreationDate="2010-02-03T00:00:00.000" />',
                  '  <row Id="3" PostTypeId="2" ParentId="2" />', '  <row Id="4" PostTypeId="1" AcceptedAnswerId="5" />',
                  '  <row Id="5" PostTypeId="2" ParentId="4" />', '  <row PostTypeId="1" AcceptedAnswerId="5" />'],
    "comment_rows": ['  <row Id="7" PostId="88" UserId="2" CreationDate="2010-04-30T12:00:00.000" />'] * 2
                    + ['  <row Id="8" PostId="3" UserId="1" CreationDate="2009-01-01T00:00:00.000" />'],
}


@pytest.fixture()
def made_up(spark, scratch_dir):
    for name, lines in DUMP.items():
        write_dump(spark, scratch_dir, name, lines)
    return scratch_dir


def records(spark, base, table, fields):
    return [{column: python_value(python_attrs(line).get(name), kind) for name, column, kind in fields}
            for line in data_lines(spark, base, table)]


def test_broken_references_of_a_small_dump(spark, made_up):
    assert sorted(map(tuple, forum_broken_references(spark, made_up).collect()), key=str) == sorted([
        ("posts", 1, "accepted_answer_id", 5, "wrong_post"), ("posts", None, "accepted_answer_id", 5, "wrong_post"),
        ("posts", 2, "owner_user_id", 9, "missing"), ("posts", 3, "parent_id", 2, "wrong_post"),
        ("comments", 7, "post_id", 88, "missing")], key=str)


def test_retention_of_a_small_dump(spark, made_up):
    january = dt.date(2010, 1, 1)
    assert sorted(map(tuple, user_retention_by_cohort(spark, made_up).collect())) == [
        (january, 0, 2, 0, 0.0), (january, 1, 2, 1, 0.5), (january, 2, 2, 0, 0.0), (january, 3, 2, 1, 0.5)]


def test_empty_dumps_give_no_rows(spark, scratch_dir):
    for name in DUMP:
        write_dump(spark, scratch_dir, name, ["<rows>", "</rows>"])
    assert forum_broken_references(spark, scratch_dir).count() == user_retention_by_cohort(spark, scratch_dir).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_broken_references_match_single_lookups(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    posts, comments = records(spark, base, "post_rows", POST_FIELDS), records(spark, base, "comment_rows", COMMENT_FIELDS)
    users, by_id = {u["id"] for u in records(spark, base, "user_rows", USER_FIELDS)}, defaultdict(list)
    for post in posts:
        by_id[post["id"]].append(post)
    want = set()

    def refer(source, row, field, known, fits=True):
        if row[field] is not None and not (known and fits):
            want.add((source, row["id"], field, row[field], "wrong_post" if known else "missing"))

    for row in posts:
        parents, accepted = by_id.get(row["parent_id"], []), by_id.get(row["accepted_answer_id"], [])
        refer("posts", row, "owner_user_id", row["owner_user_id"] in users)
        refer("posts", row, "parent_id", bool(parents), any(p["post_type_id"] == 1 for p in parents))
        refer("posts", row, "accepted_answer_id", bool(accepted),
              any(p["post_type_id"] == 2 and p["parent_id"] is not None and p["parent_id"] == row["id"] for p in accepted))
    for row in comments:
        refer("comments", row, "post_id", row["post_id"] in by_id)
        refer("comments", row, "user_id", row["user_id"] in users)
    got = [tuple(r) for r in forum_broken_references(spark, base).collect()]
    assert len(got) == len(set(got)) > 0 and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_retention_matches_single_lookups(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    month = lambda date: int(date[:4]) * 12 + int(date[5:7]) - 1
    joined, active, last = {}, defaultdict(set), 0
    for user in records(spark, base, "user_rows", USER_FIELDS):
        if user["id"] is not None and user["creation_date"] is not None:
            joined[user["id"]] = min(joined.get(user["id"], 10 ** 9), month(user["creation_date"]))
    for table, fields, owner in (("post_rows", POST_FIELDS, "owner_user_id"), ("comment_rows", COMMENT_FIELDS, "user_id")):
        for row in records(spark, base, table, fields):
            if row["creation_date"] is not None:
                active[month(row["creation_date"])].add(row[owner])
                last = max(last, month(row["creation_date"]))
    want = {}
    for cohort in set(joined.values()):
        people = {user for user, start in joined.items() if start == cohort}
        for number in range(last - cohort + 1):
            here = len(people & active[cohort + number])
            want[dt.date(cohort // 12, cohort % 12 + 1, 1), number] = (len(people), here, pytest.approx(here / len(people)))
    got = user_retention_by_cohort(spark, base).collect()
    assert len(got) == len(want) > 0 and {(r[0], r[1]): tuple(r[2:]) for r in got} == want
