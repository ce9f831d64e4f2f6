"""Forum threads and users' authority on small made-up dumps."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from test_forum_bruteforce import data_lines, python_attrs, python_value
from tallyloom.operators.graph import authority
from tallyloom.plans import threads
from tallyloom.sources.xml_rows import COMMENT_FIELDS, POST_FIELDS


def write_dump(spark, folder, name, lines):
    spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(os.path.join(folder, f"{name}.parquet"))


def current(spark, base, table, fields):
    """Records by id, read line by line; the greatest line of an id counts."""
    found = {}
    for line in sorted(data_lines(spark, base, table)):
        row = {column: python_value(python_attrs(line).get(name), kind) for name, column, kind in fields}
        found[row["id"]] = row
    found.pop(None, None)
    return [found[i] for i in sorted(found)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_threads_match_records_read_one_by_one(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    posts, comments = current(spark, base, "post_rows", POST_FIELDS), current(spark, base, "comment_rows", COMMENT_FIELDS)

    def comments_on(post):
        return [(c["id"], c["user_id"], c["score"], c["text"]) for c in comments if c["post_id"] == post["id"]]

    want = {}
    for question in (p for p in posts if p["post_type_id"] == 1):
        answers = [(a["id"], a["owner_user_id"], a["score"], a["body"], comments_on(a))
                   for a in posts if a["post_type_id"] == 2 and a["parent_id"] == question["id"]]
        tags = None if question["tags"] is None else list(question["tags"])
        want[question["id"]] = (question["title"], question["body"], tags, question["score"],
                                question["owner_user_id"], comments_on(question), answers)
    plain = lambda value: tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value
    rows = threads.question_threads(spark, base).collect()
    assert len(rows) == len(want) > 0
    assert {r[0]: plain(r[1:]) for r in rows} == {key: plain(value) for key, value in want.items()}


def test_exports_repeated_and_records_without_a_thread(spark, scratch_dir):
    write_dump(spark, scratch_dir, "post_rows", [
        '<row Id="1" PostTypeId="1" Title="older" />', '<row Id="&#49;" PostTypeId="1" Title="older" />', '<row Id="1" PostTypeId="1" Title="second" />',
        '<row Id="3" PostTypeId="2" ParentId="1" />', '<row Id="2" PostTypeId="2" ParentId="1" />', '<row Id="2" PostTypeId="2" ParentId="1" />',
        '<row Id="4" PostTypeId="2" ParentId="99" />', '<row PostTypeId="1" />', '<row Id="5" PostTypeId="5" />', '<row Id="6" PostTypeId="1" />'])
    write_dump(spark, scratch_dir, "comment_rows", [
        '<row Id="8" PostId="2" Text="b" />', '<row Id="7" PostId="2" />', '<row Id="9" PostId="99" />', '<row PostId="1" />', '<row Id="10" />'])
    found = {r["question_id"]: r for r in threads.question_threads(spark, scratch_dir).collect()}
    assert found.keys() == {1, 6} and found[1]["title"] == "second" and found[1]["comments"] == []
    assert [(a["id"], [c["id"] for c in a["comments"]]) for a in found[1]["answers"]] == [(2, [7, 8]), (3, [])]
    assert found[6]["answers"] == [] and found[6]["comments"] == []


def exact_authority(edges, damping):
    nodes = sorted({n for a, b, _ in edges for n in (a, b)})
    at, size = {n: i for i, n in enumerate(nodes)}, len(nodes)
    passed = np.zeros((size, size))
    for a, b, weight in edges:
        passed[at[b], at[a]] += weight
    given = passed.sum(axis=0)
    passed[:, given > 0] /= given[given > 0]
    passed[:, given == 0] = 1 / size
    return dict(zip(nodes, np.linalg.solve(np.eye(size) - damping * passed, np.full(size, (1 - damping) / size))))


@pytest.mark.parametrize("edges", [
    [(1, 2, 1), (2, 1, 1)],                                         # a circle never runs dry
    [(1, 2, 3), (1, 3, 1), (2, 3, 1), (3, 4, 2)],                   # a chain does
    [(i, 0, 1) for i in range(1, 40)] + [(0, 1, 5), (0, 2, 1), (2, 3, 1), (2, 3, 1)],   # one node gets nearly all
])
def test_authority_is_near_the_exact_solution(spark, edges):
    table = spark.createDataFrame([*edges, (None, 1, 1), (1, None, 1)], "a long, b long, votes long")
    got = {r["node"]: r for r in authority(table, "a", "b", "votes").collect()}
    want = exact_authority(edges, 0.85)
    assert got.keys() == want.keys() and sum(r["authority"] for r in got.values()) == pytest.approx(1)
    assert all(got[n]["authority"] == pytest.approx(want[n], rel=1e-3) for n in want)
    received = Counter()
    for _, b, votes in edges:
        received[b] += votes
    assert {n: r["received"] for n, r in got.items()} == {n: received[n] for n in want}


def test_authority_of_no_edges(spark):
    assert authority(spark.createDataFrame([], "a long, b long, votes long"), "a", "b", "votes").count() == 0


def test_votes_leave_out_owners_answers_and_unknown_people(spark, scratch_dir):
    write_dump(spark, scratch_dir, "post_rows", [
        '<row Id="1" PostTypeId="1" OwnerUserId="10" />', '<row Id="2" PostTypeId="2" ParentId="1" OwnerUserId="11" />',
        '<row Id="3" PostTypeId="2" ParentId="1" OwnerUserId="10" />', '<row Id="4" PostTypeId="2" ParentId="1" />',
        '<row Id="5" PostTypeId="2" ParentId="2" OwnerUserId="12" />', '<row Id="6" PostTypeId="2" ParentId="1" OwnerUserId="11" />'])
    assert [tuple(r) for r in threads.answer_votes(spark, scratch_dir).collect()] == [(10, 11, 2)]
    rank = threads.answer_authority_rank(spark, scratch_dir).collect()
    assert {r["user_id"]: r["votes"] for r in rank} == {10: 0, 11: 2}
