"""Chats, vector search and archives on small made-up tables."""

from __future__ import annotations

import glob
import gzip
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.chat_format import render_chats
from tallyloom.llm.vector_search import top_inner_products
from tallyloom.llm.warc import MANIFEST, payload_digest, read_warc, with_revisits, write_warc


def test_snapshots_of_a_longer_chat_are_dropped(spark):
    # made-up chat turns
    talk = [("user", "hi"), ("bot", None), ("user", "bye")]
    rows = [(conv, turn, *talk[turn]) for conv, size in ((1, 1), (2, 3), (3, 2), (4, 3)) for turn in range(size)]
    rows += [(5, 0, "user", "other"), (5, 0, "user", "other")]
    got = render_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r["conv_id"], r["n_turns"], r["snapshots"]) for r in got) == [(2, 3, 2), (5, 1, 1)]


def test_best_products_match_brute_force(spark):
    vectors = {i: [(i * 7) % 11 - 5, (i * 3) % 5, i % 2] for i in range(60)}
    table = spark.createDataFrame([*vectors.items(), (99, None), (98, [1, None, 2])], "vec_id long, vector array<long>")
    got = top_inner_products(table, F.col("vec_id") % 20 == 0, 5).collect()
    want = []
    for query in (0, 20, 40):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == want


def test_archives_give_back_what_they_hold(spark, scratch_dir):
    rows = [("a", "http://x/1", None, b"one\r\n\r\ntwo"), ("b", None, "a", b"one\r\n\r\ntwo"), ("c", "u", None, None)]
    path = os.path.join(scratch_dir, "warc")
    write_warc(spark.createDataFrame(rows, "record_id string, target_uri string, refers_to string, payload binary"), path)
    got = {r["record_id"]: (r["record_type"], r["payload_bytes"], r["payload"]) for r in read_warc(spark, path).collect()}
    assert got == {"a": ("response", 10, b"one\r\n\r\ntwo"), "b": ("revisit", 10, None), "c": ("response", 0, b"")}
    assert read_warc(spark, path).where("record_type = 'revisit'").count() == 1


# A made-up archive as other tools write it: lower-case names, no sizes of payloads, records of several types.
FOREIGN = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 6\r\n\r\na: b\r\n\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nwarc-record-id: <urn:uuid:1>\r\nwarc-target-uri: http://x/\r\n"
    b"content-type: application/http;msgtype=response\r\ncontent-length: 35\r\n\r\nHTTP/1.1 200 OK\r\nA: b\r\n\r\none\r\n\r\ntwo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n"]


@pytest.mark.parametrize("name, pack", [
    ("x.warc", b"".join), ("x.warc.gz", lambda records: b"".join(map(gzip.compress, records))),
    ("deep/x.warc.gz", lambda records: gzip.compress(b"".join(records)))])
def test_archives_of_other_tools_are_read(spark, scratch_dir, name, pack):
    path = os.path.join(scratch_dir, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(pack(FOREIGN * 3))
    for place in (scratch_dir, path):
        rows = read_warc(spark, place).collect()
        assert [r["record_type"] for r in rows] == ["warcinfo", "response", "metadata"] * 3
        assert (rows[0]["payload"], rows[1]["payload"], rows[2]["payload"]) == (b"a: b\r\n", b"one\r\n\r\ntwo", b"")
        assert (rows[1]["payload_bytes"], rows[1]["payload_digest"]) == (10, payload_digest(b"one\r\n\r\ntwo"))
    assert read_warc(spark, path).where("record_type = 'metadata'").count() == 3


def test_written_records_are_gzip_members_of_standard_records(spark, scratch_dir):
    path = os.path.join(scratch_dir, "warc")
    long = bytes(range(256)) * 4000
    write_warc(spark.createDataFrame([("a", "u", None, long), ("b", "u", None, b"")], "record_id string, target_uri string, refers_to string, payload binary").coalesce(1), path)
    archive, = glob.glob(f"{path}/*.warc.gz")
    with gzip.open(archive) as file:
        content = file.read()
    assert content.count(b"WARC/1.1\r\n") == 2 and long in content
    os.makedirs(f"{scratch_dir}/moved")
    shutil.copy(archive, f"{scratch_dir}/moved")                     # without the list of files
    assert [r["payload"] for r in read_warc(spark, f"{scratch_dir}/moved").collect()] == [long, b""]
    assert os.path.exists(f"{path}/{MANIFEST}")


def test_filters_leave_payloads_packed(spark, scratch_dir):
    """The first record's payload is damaged on purpose: only reading it fails."""
    path = os.path.join(scratch_dir, "warc")
    noise = os.urandom(1 << 20)
    write_warc(spark.createDataFrame([("a", "u", None, noise), ("b", "u", None, b"fine")], "record_id string, target_uri string, refers_to string, payload binary").coalesce(1), path)
    archive, = glob.glob(f"{path}/*.warc.gz")
    with open(archive, "r+b") as file:
        file.seek(1 << 19)
        file.write(bytes(1000))
    assert [r["payload"] for r in read_warc(spark, path).where("record_id = 'b'").collect()] == [b"fine"]
    assert [r["record_id"] for r in read_warc(spark, path, payload=False).collect()] == ["a", "b"]
    with pytest.raises(Exception, match="zlib|incorrect|invalid"):
        read_warc(spark, path).collect()


def test_equal_payloads_refer_to_the_largest_id(spark):
    pages = [(1, "x"), (2, "x"), (3, None), (4, ""), (5, "y"), (2, "x"), (None, "x")]
    got = with_revisits(spark.createDataFrame(pages, "page_id long, html string"), "page_id", "html").collect()
    assert sorted(((r["page_id"] or 0), r["refers_to"]) for r in got if r["refers_to"]) == [(0, 2), (1, 2), (3, 4)]
    assert with_revisits(spark.createDataFrame(pages, "page_id long, html string"), "page_id", "html", 2).where("refers_to is not null").count() == 0
