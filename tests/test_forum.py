"""Forum dump jobs on a small hand-built dump and on the shared test tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.xml import attribute_map, xml_unescape
from tallyloom.operators.ordering import shuffle_rows
from tallyloom.plans import forum
from tallyloom.sources.xml_rows import USER_FIELDS

# A tiny made-up dump of each kind, framed like the real files.
USERS = [
    '<?xml version="1.0" encoding="utf-8"?>', "<users>",
    '  <row Id="1" Reputation="50" Location="Boston, MA" />',
    '  <row Id="2" Reputation="50" Location="Austin,TX" />',
    '  <row Id="3" Reputation="9" Location="lives in Paris" />',
    '  <row Reputation="99" />',
    "</users>",
]
COMMENTS = [
    '<?xml version="1.0" encoding="utf-8"?>', "<comments>",
    '  <row Id="10" UserId="1" CreationDate="2010-01-02T03:04:05.000" Text="a" />',
    '  <row Id="11" UserId="1" Text="b" />',
    '  <row Id="12" UserId="8" Text="c" />',
    '  <row Id="13" Text="d" />',
    "</comments>",
]
POSTS = [
    '<?xml version="1.0" encoding="utf-8"?>', "<posts>",
    '  <row Id="20" Tags="&lt;hadoop&gt;&lt;Pig&gt;" Body="About HADOOP" />',
    '  <row Id="21" Tags="&lt;hive&gt;&lt;hive&gt;" />',
    '  <row Id="22" Body="hadoop" />',
    '  <row Id="23" Tags="&lt;hadoop2&gt;" Body="hadooping" />',
    "</posts>",
]


@pytest.fixture(scope="module")
def dump_dir(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("dumps"))
    for name, lines in (("user_rows", USERS), ("comment_rows", COMMENTS), ("post_rows", POSTS)):
        spark.createDataFrame([(line,) for line in lines], "line string") \
            .write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def ids(rows, attr="Id"):
    out = []
    for line in rows:
        m = re.search(rf'\s{attr}="([^"]*)"', line or "")
        out.append(m.group(1) if m else None)
    return out


@pytest.mark.parametrize("how, expected", [
    ("inner", [("1", "10"), ("1", "11")]),
    ("left", [("1", "10"), ("1", "11"), ("2", None), ("3", None)]),
    ("right", [("1", "10"), ("1", "11"), (None, "12")]),
    ("full", [("1", "10"), ("1", "11"), ("2", None), ("3", None), (None, "12")]),
    ("anti", [("2", None), ("3", None), (None, "12")]),
])
def test_user_comment_joins(spark, dump_dir, how, expected):
    rows = forum.user_comment_join(spark, dump_dir, how).collect()
    got = sorted(zip(ids([r.user_line for r in rows]), ids([r.comment_line for r in rows])),
                 key=repr)
    assert got == sorted(expected, key=repr)


def test_unknown_join_type_is_an_error(spark, dump_dir):
    with pytest.raises(ValueError):
        forum.user_comment_join(spark, dump_dir, "semi")
    assert forum.user_comment_join(spark, dump_dir, "FULL").count() == 5


def test_lookups_attach_at_most_one_user(spark, dump_dir, tmp_path):
    inner = forum.comment_user_lookup_inner(spark, dump_dir).collect()
    left = forum.comment_user_lookup_left(spark, dump_dir).collect()
    assert len(inner) == 2 and len(left) == 3
    # a later snapshot of user 1 replaces the earlier one, and counts stay
    extra = USERS[:-1] + ['  <row Id="1" Reputation="70" LastAccessDate="2012-01-01T00:00:00" />',
                          "</users>"]
    base = str(tmp_path)
    spark.createDataFrame([(x,) for x in extra], "line string").write.parquet(
        os.path.join(base, "user_rows.parquet"))
    spark.read.parquet(os.path.join(dump_dir, "comment_rows.parquet")).write.parquet(
        os.path.join(base, "comment_rows.parquet"))
    rows = forum.comment_user_lookup_inner(spark, base).collect()
    assert len(rows) == 2 and all('Reputation="70"' in r.user_line for r in rows)
    assert forum.comment_user_lookup_left(spark, base).count() == 3


def test_distinct_labels_top_and_bins(spark, dump_dir):
    assert sorted(r.user_id for r in forum.distinct_commenters(spark, dump_dir).collect()) == \
        ["1", "8"]
    labels = {r.label: r.users for r in forum.users_per_state(spark, dump_dir).collect()}
    assert labels == {"MA": 1, "Unknown": 1, "IN": 1, "NullOrEmpty": 1}
    top = forum.top_ten_users_by_reputation(spark, dump_dir).collect()
    assert [(r.rank, r.reputation, r.id) for r in top] == [(1, 50, "2"), (2, 9, "3")]
    bins = sorted((r.bin, ids([r.line])[0]) for r in forum.bin_posts_by_tag(spark, dump_dir).collect())
    assert bins == [("hadoop-post", "20"), ("hadoop-post", "23"), ("hadoop-tag", "20"),
                    ("hive-tag", "21"), ("hive-tag", "21"), ("pig-tag", "20")]
    counts = {r.bin: r.rows for r in forum.post_bin_counts(spark, dump_dir).collect()}
    assert counts == {"hadoop-post": 2, "hadoop-tag": 1, "hive-tag": 2, "pig-tag": 1}
    per_state = {r.label: r.comments for r in forum.comments_per_state(spark, dump_dir).collect()}
    assert per_state == {"MA": 2}


def test_state_label_rules(spark):
    from tallyloom.functions.states import state_label
    cases = [("Boston, MA", "MA"), ("Austin,TX", "Unknown"), (" ", "Unknown"),
             ("lives in Paris", "IN"), ("", "NullOrEmpty"), (None, "NullOrEmpty"),
             ("sioux falls sd", "Unknown"), ("san francisco sf", "SF"), ("dc", "Unknown"),
             ("ny\tor ca", "NY")]
    df = spark.createDataFrame(cases, "loc string, want string")
    got = df.select(state_label("loc").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_anonymized_lines(spark, dump_dir):
    lines = sorted(r.line for r in forum.anonymize_comments(spark, dump_dir).collect())
    assert lines == ['<row CreationDate="2010-01-02" Text="a" />', '<row Text="b" />',
                     '<row Text="c" />', '<row Text="d" />']


def test_anonymize_keeps_escapes_and_sorts_names(spark):
    # made-up comment line with escaped text and attributes out of order
    line = '  <row Text="x &amp; y" Id="5" Score="2" CreationDate="2011-05-06 07:08:09" UserId="7" />'
    df = spark.createDataFrame([(line,), ("<row />",)], "line string")
    out = df.select(attribute_map("line").alias("a")).where(F.size("a") > 0) \
        .select(forum.anonymized_line(F.col("a")).alias("line")).collect()
    assert [r.line for r in out] == [
        '<row CreationDate="2011-05-06 07:08:09" Score="2" Text="x &amp; y" />']


def test_shuffle_keeps_every_line_and_repeats_with_seed(spark, sf_small):
    src = spark.read.parquet(os.path.join(sf_small, "comment_rows.parquet"))
    a = forum.shuffled_comment_outputs(spark, sf_small, outputs=10, seed=7)
    assert sorted(r.line for r in a.collect()) == sorted(r.line for r in src.collect())

    def placed(df):
        return sorted((r.output, r.line) for r in df.collect())

    outputs = {o for o, _ in placed(a)}
    assert outputs <= set(range(10)) and len(outputs) > 1
    b = forum.shuffled_comment_outputs(spark, sf_small, outputs=10, seed=7)
    c = forum.shuffled_comment_outputs(spark, sf_small, outputs=10, seed=8)
    assert placed(a) == placed(b) and placed(a) != placed(c)


def test_shuffle_spreads_repeated_line(spark):
    # one made-up line repeated many times spreads over tasks and outputs
    df = spark.createDataFrame([("<row Text=\"same\" />",)] * 400 + [("<row />",)] * 4, "line string")
    out = shuffle_rows(df, seed=3, outputs=4, partitions=6)
    sizes = out.rdd.glom().map(len).collect()
    assert sum(sizes) == 404 and max(sizes) < 400
    assert {r.output for r in out.select("output").distinct().collect()} == set(range(4))


def _python_unescape(text: str) -> str:
    names = {"lt": "<", "gt": ">", "amp": "&", "quot": '"', "apos": "'"}

    def repl(m):
        ref = m.group(1)
        if ref in names:
            return names[ref]
        code = int(ref[2:], 16) if ref[1] in "xX" else int(ref[1:])
        if 0 < code <= 0x10FFFF and not 0xD800 <= code <= 0xDFFF:
            return chr(code)
        return m.group(0)
    return re.sub(r"&(lt|gt|amp|quot|apos|#[xX][0-9a-fA-F]{1,8}|#[0-9]{1,9});", repl, text)


def test_unescape_matches_single_pass_decoder(spark):
    rng = random.Random(11)
    parts = ["&lt;", "&gt;", "&amp;", "&quot;", "&apos;", "&#xA;", "&#10;", "&#x1F600;",
             "&#233;", "&amp;lt;", "&", ";", "#", "x", "é", "a b", "&bogus;", "&#xD800;",
             "&#99999999;", "&#X41;", "<p>", "&&", "&#;"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    texts += ["", "plain", "&", "&amp;"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(xml_unescape("t").alias("d")).collect()]
    assert got == [_python_unescape(t) for t in texts]


def _python_user(line):
    attrs = dict(re.findall(r'\s([^\s="/<>]+)="([^"]*)"', line)[::-1])
    out = []
    for attr, _, kind in USER_FIELDS:
        v = attrs.get(attr)
        if v is None:
            out.append(None)
        elif kind in ("int", "long"):
            out.append(int(v) if re.fullmatch(r"\s*[+-]?\d+\s*", v) else None)
        elif kind == "timestamp":
            ok = re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?", v)
            out.append(dt.datetime.fromisoformat(v[:26]).isoformat() if ok else None)
        else:
            out.append(_python_unescape(v))
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_users_matches_python_reading(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    lines = [r.line for r in spark.read.parquet(os.path.join(base, "user_rows.parquet")).collect()]
    expected = sorted((_python_user(x) for x in lines if re.match(r"\s*<row ", x)), key=repr)
    got = []
    for r in forum.ingest_user_rows(spark, base).collect():
        vals = list(r)
        vals = [v.replace(tzinfo=None).isoformat() if isinstance(v, dt.datetime) else v
                for v in vals]
        got.append(tuple(vals))
    assert sorted(got, key=repr) == expected


def test_ingest_posts_tags(spark, dump_dir):
    rows = {r.id: r for r in forum.ingest_post_rows(spark, dump_dir).collect()}
    assert rows[20].tags == ["hadoop", "Pig"] and rows[21].tags == ["hive", "hive"]
    assert rows[22].tags is None and rows[22].body == "hadoop"
    comments = {r.id: r for r in forum.ingest_comment_rows(spark, dump_dir).collect()}
    assert comments[10].creation_date.replace(tzinfo=None) == dt.datetime(2010, 1, 2, 3, 4, 5)
    assert comments[13].user_id is None


def test_merge_user_snapshots(spark, dump_dir):
    users = spark.read.parquet(os.path.join(dump_dir, "user_rows.parquet"))
    current = forum.merge_user_snapshots(None, users)
    assert sorted(r.id for r in current.collect()) == ["1", "2", "3"]
    update = spark.createDataFrame(
        [('  <row Id="2" Reputation="75" LastAccessDate="2013-01-01T00:00:00" />',),
         ('  <row Id="4" Reputation="1" />',)], "line string")
    merged = {r.id: r for r in forum.merge_user_snapshots(current, update).collect()}
    assert sorted(merged) == ["1", "2", "3", "4"]
    assert merged["2"].reputation == 75 and merged["2"].last_access_date == "2013-01-01T00:00:00"


def test_written_outputs(spark, dump_dir, scratch_dir):
    joined = forum.user_comment_join_full(spark, dump_dir)
    forum.write_joined_lines(joined, os.path.join(scratch_dir, "full"))
    lines = [r.value for r in spark.read.text(os.path.join(scratch_dir, "full")).collect()]
    assert len(lines) == 5 and sum(1 for x in lines if x.endswith("\t")) == 2
    assert sum(1 for x in lines if x.startswith("\t")) == 1
    forum.write_post_bins(forum.bin_posts_by_tag(spark, dump_dir), os.path.join(scratch_dir, "bins"))
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(scratch_dir, "bins", "bin=*")))
    assert folders == ["bin=hadoop-post", "bin=hadoop-tag", "bin=hive-tag", "bin=pig-tag"]


def test_attribute_map_duplicates_and_order(spark):
    # made-up line: attributes out of order and one name repeated
    line = '  <row B="2" A="1" B="3" Text="a=b &quot;c&quot;" />'
    row = spark.createDataFrame([(line,)], "line string") \
        .select(attribute_map("line").alias("m")).collect()[0]
    assert row.m == {"B": "2", "A": "1", "Text": "a=b &quot;c&quot;"}


def test_read_and_write_xml_rows(spark, scratch_dir):
    from tallyloom.sources.sinks import write_xml_rows
    from tallyloom.sources.xml_rows import COMMENT_FIELDS, read_xml_rows
    dump = os.path.join(scratch_dir, "comments.xml")
    with open(dump, "w", encoding="utf-8") as fh:
        fh.write("\n".join(COMMENTS) + "\n")
    rows = read_xml_rows(spark, dump)
    assert rows.count() == 4
    out = os.path.join(scratch_dir, "rewritten")
    write_xml_rows(rows, out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines[0] == '<row CreationDate="2010-01-02T03:04:05.000" Id="10" Text="a" UserId="1" />'
    typed = read_xml_rows(spark, out, COMMENT_FIELDS)
    assert sorted(r.id for r in typed.collect()) == [10, 11, 12, 13]
