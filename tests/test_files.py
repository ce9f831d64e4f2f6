"""Jobs from files to files: text folders and typed record files (rows made up)."""

from __future__ import annotations

import glob
import gzip
import os

import pytest

from tallyloom import cli
from tallyloom.plans import records, text
from tallyloom.sources.sequence import read_sequence, write_sequence


def test_word_index_of_plain_and_packed_files(spark, scratch_dir):
    files = {"b one/x.txt": "map  Map\tmap,\n\nmap", "b one/y.gz": "map\x0b é\r\n", "a+c/z.txt": "map é", "a+c/none.txt": ""}
    for name, content in files.items():
        path = os.path.join(scratch_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with (gzip.open if name.endswith("gz") else open)(path, "wt", encoding="utf-8", newline="") as file:
            file.write(content)
    got = text.text_file_word_index(spark, [os.path.join(scratch_dir, name) for name in ("b one", "a+c")]).collect()
    assert {r["word"]: (r["count"], [tuple(p) for p in r["postings"]]) for r in got} == {
        "map": (3, [("a+c", 1), ("b one", 2)]), "Map": (1, [("b one", 1)]), "map,": (1, [("b one", 1)]),
        "map\x0b": (1, [("b one", 1)]), "é": (2, [("a+c", 1), ("b one", 1)])}
    assert cli.main(["text_file_word_index", scratch_dir, os.path.join(scratch_dir, "out")]) == 0
    assert spark.read.parquet(os.path.join(scratch_dir, "out")).count() == len(got)


@pytest.mark.parametrize("kind, keys", [
    ("bigint", [9, 10, -1, 2 ** 40, 0, 9, -2 ** 63]), ("int", [3, -3, 3]), ("string", ["b", "", "é", "a"]),
    ("double", [1.5, -0.5]), ("float", [1.5, -0.5]), ("boolean", [True, False]), ("binary", [b"\xff", b"", b"\x01"])])
def test_records_keep_their_types(spark, scratch_dir, kind, keys):
    source, target = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    rows = [(key, f"v{i}") for i, key in enumerate(keys)]
    write_sequence(spark.createDataFrame(rows, f"k {kind}, v string"), source, "k", "v")
    back = records.sort_record_file(spark, source, target, kind, "string", outputs=3, partitions=5)
    assert back.dtypes == [("key", kind), ("value", "string")]
    plain = lambda value: bytes(value) if kind == "binary" else value
    assert sorted((plain(r["key"]), r["value"]) for r in back.collect()) == sorted(rows)
    in_order = [plain(r["key"]) for output in range(3) for file in sorted(glob.glob(f"{target}/output={output}/part-*"))
                for r in read_sequence(spark, file, kind, "string").collect()]
    assert in_order == sorted(keys)
    headers = {open(file, "rb").read(60) for folder in (source, f"{target}/output=*") for file in glob.glob(f"{folder}/part-*")}
    assert len({header.split(b"\x00")[0] for header in headers}) == 1      # the types are named in every file


def test_copies_of_one_key_are_split(spark, scratch_dir):
    write_sequence(spark.range(4000).selectExpr("id div 3000 as key", "cast(id as string) as value"), f"{scratch_dir}/in")
    records.sort_record_file(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", "bigint", "string", outputs=2, partitions=8)
    sizes = [read_sequence(spark, file, "bigint", "string").count() for file in glob.glob(f"{scratch_dir}/out/output=*/part-*")]
    assert len(sizes) == 8 and sum(sizes) == 4000 and max(sizes) < 2000


def test_record_sort_from_the_command_line(spark, scratch_dir):
    write_sequence(spark.createDataFrame([(2, "b"), (1, "a")], "key long, value string"), f"{scratch_dir}/in")
    assert cli.main(["sort_record_file", f"{scratch_dir}/in", f"{scratch_dir}/out", "--key-type", "bigint",
                     "--value-type", "string", "--outputs", "2"]) == 0
    assert read_sequence(spark, f"{scratch_dir}/out/output=*", "bigint", "string").count() == 2


def test_unknown_types_are_named(spark, scratch_dir):
    with pytest.raises(ValueError, match="date"):
        write_sequence(spark.sql("select current_date() as key, 'a' as value"), f"{scratch_dir}/in")
