"""Text operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import simhash
from tallyloom.llm.decontaminate import benchmark_overlap
from tallyloom.llm.repeated_text import _send_fragments, _unpack, smallest_documents, without_repeats
from tallyloom.llm.simhash import near_duplicate_groups
from tallyloom.llm.suffix_array import common_prefixes, suffix_order
from tallyloom.llm.token_counts import (
    SETTLED, SPLIT_PATTERN, TokenCounter, read_tokenizer, single_token_strings, with_token_counts)

LOWER = {c: c + 32 for c in range(65, 91)}


def invented_texts(seed: int, count: int = 60) -> list[tuple]:
    """Made-up texts with shared passages, copies and odd cases."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 6))) for _ in range(80)]
    passage = " ".join(pick.choice(words) for _ in range(40))
    texts = []
    for _ in range(count):
        text = " ".join(pick.choice(words) for _ in range(pick.choice([0, 1, 2, 5, 30, 150])))
        if pick.random() < 0.4:
            cut = pick.randrange(60)
            text += " " + passage[cut:cut + pick.randint(40, 200)] + "\n" + text[:30]
        texts.append(text)
    texts += [texts[5], texts[6].upper(), None, "", " \t\n", "a" * 700, "a" * 400 + "b", "x" * 49, "é" * 60, "é" * 60]
    return list(enumerate(texts))


def test_suffixes_are_sorted_and_prefixes_exact():
    draw = np.random.default_rng(3)
    for size in (1, 2, 50, 400):
        text = draw.integers(97, 99, size).astype(np.uint8)
        text[size // 2:] = text[:size - size // 2]
        raw, order = text.tobytes(), suffix_order(text, 50)
        assert list(order) == sorted(range(size), key=lambda i: (raw[i:i + 50].ljust(50, b"\0"), i))
        shared = common_prefixes(text, order, 50)
        for before, here, got in zip(order, order[1:], shared[1:]):
            true = len(os.path.commonprefix([raw[before:], raw[here:]]))
            assert min(true, 50) == min(got, 50)


def without_repeats_by_hand(rows, length=50):
    first, result = {}, {}
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    for doc, text in order:
        raw = (text or "").encode()
        for at in range(len(raw) - length + 1):
            first.setdefault(raw[at:at + length], doc)
    for doc, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for at in range(len(raw) - length + 1):
            if first[raw[at:at + length]] != doc:
                gone[at:at + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[doc, text] = bytes(b for b, g in zip(raw, gone) if not g), runs
    return result


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_match_brute_force(documents, seed):
    rows = invented_texts(seed) + [(None, "z" * 60), (None, "a" * 55)]
    docs = documents(rows).withColumnRenamed("source", "kept")      # a clashing name
    got = without_repeats(docs).collect()
    want = without_repeats_by_hand(rows)
    assert len(got) == len(rows)
    assert all((bytes(r["kept"]), r["removed_runs"]) == want[r["doc_id"], r["text"]] for r in got)


def test_a_passage_in_very_many_documents_travels_once():
    passage = "".join(map(chr, np.random.default_rng(2).integers(97, 123, 300)))
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(5000)), pa.array(range(5000)), pa.array([passage] * 5000)], names=["doc_id", "text_key", "text"])
    codec, sent = pa.Codec("zstd"), []
    for part in _send_fragments(50, 8)(iter([batch])):
        sent += [_unpack([data.as_py() for data in packed], codec) for packed in zip(*part.columns[1:])]
    assert {int(doc) for text, field in sent if len(text) for doc in field["doc"]} == {0}
    (settled,) = (field for text, field in sent if not len(text))
    assert list(settled["doc"]) == list(range(1, 5000)) and set(settled["windows"]) == {251}


def test_arrays_of_one_group_are_merged_by_binary_search():
    draw = np.random.default_rng(5)
    text = draw.integers(97, 100, 3000).astype(np.uint8)
    text[1500:] = text[:1500]
    starts, windows = np.arange(0, 3000, 100), np.full(30, 81)
    docs, groups = np.arange(30), np.zeros(30, np.uint64)
    whole = smallest_documents(text, starts, windows, docs, groups, 20)
    assert (whole.reshape(30, -1) == docs[:, None] % 15).all()
    assert (smallest_documents(text, starts, windows, docs, groups, 20, largest=450) == whole).all()
    assert (smallest_documents(text, starts, windows, docs, groups, 20, largest=60) == whole).all()


def fingerprint_by_hand(text, size=3):
    from xxhash import xxh64_intdigest
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_brute_force(documents):
    rows = invented_texts(4)
    long = " ".join(f"w{i}" for i in range(600))
    rows += [(1000 + i, long.replace(f"w{7 * i} ", "other ", 1)) for i in range(40)] + [(1003, rows[5][1])]
    got = near_duplicate_groups(documents(rows)).collect()
    prints = {row: fingerprint_by_hand(row[1]) for row in rows}
    parent = {p: p for p in prints.values()}

    def root(p):
        return p if parent[p] == p else root(parent[p])

    for a, b in combinations(list(parent), 2):
        if (a ^ b).bit_count() <= 2:
            parent[root(a)] = root(b)
    smallest = {}
    for row, p in prints.items():
        smallest[root(p)] = min(smallest.get(root(p), row[0]), row[0])
    assert len(got) == len(rows)
    assert sorted((r["doc_id"], int(r["fingerprint"], 16), r["component_id"]) for r in got) == sorted(
        (doc, prints[doc, text], smallest[root(prints[doc, text])]) for doc, text in rows)
    assert sum(r["representative"] for r in got) == len(smallest)


def test_every_near_pair_shares_a_block():
    draw = np.random.default_rng(1)
    prints = np.unique(np.concatenate([draw.integers(0, 1 << 40, 300).astype(np.uint64)] * 3)
                       ^ (np.uint64(1) << draw.integers(0, 64, 900).astype(np.uint64)))
    linked = set()
    for mask in simhash.block_masks(2):
        a, b = simhash.near_links((prints & np.uint64(mask)).view(np.int64), prints, 2)
        linked |= set(zip(a.tolist(), b.tolist()))
    parent = {int(p): int(p) for p in prints}

    def root(p):
        return p if parent[p] == p else root(parent[p])

    for a, b in linked:
        assert a != b
        parent[root(a)] = root(b)
    for i, p in enumerate(prints):
        for q in prints[i + 1:][np.bitwise_count(prints[i + 1:] ^ p) <= 2]:
            assert root(int(p)) == root(int(q))


def overlap_by_hand(docs, items, window=13):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    known = {}
    for item, text in items:
        words = split(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            known.setdefault(tuple(words[at:at + size]), set()).add(item)
    for doc, text in docs:
        words, hit, found = split(text), set(), set()
        for size in {len(k) for k in known}:
            for at in range(len(words) - size + 1):
                if items_here := known.get(tuple(words[at:at + size])):
                    found |= items_here
                    hit.update(range(at, at + size))
        yield doc, len(words), len(hit), sorted(found)


def test_benchmark_overlap_matches_brute_force(spark, documents):
    docs = invented_texts(7)
    long = [t.split() for _, t in docs if t and len(t.split()) > 100]
    items = [(n, " ".join(words[3 * n:3 * n + size])) for n, (words, size) in enumerate(zip(long, [60, 13, 14, 12, 7, 5, 4, 2, 1]))]
    items += [(90, None), (91, " .,"), (92, items[0][1]), (93, "Zq " * 20)]
    docs += [(500, "zq-ZQ " * 9), (501, "start " + items[1][1] + " end"), (500, "the same id, another text")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_overlap(documents(docs), table).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got) == sorted(overlap_by_hand(docs, items))
    assert benchmark_overlap(documents(docs), table.where("false")).where("n_hit > 0").count() == 0


TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names the folder of tokenizer files")
def test_token_counts_equal_the_library(documents):
    from tokenizers import Tokenizer
    rows = invented_texts(9) + [(100, "I'll  say: it's 3.14\n\n\tdon't  'RE x²  "), (101, "a<|endoftext|> b<|endoftext|>"),
                                (102, "日本語のテキスト 한국어 ‘quotes’ — €5 🙂🙂"), (103, "꟎࢏ word \x1c\x85 　 x"), (104, " " * 50 + "x")]
    library = Tokenizer.from_file(TOKENIZER)
    got = with_token_counts(documents(rows), TOKENIZER).collect()
    assert all(r["n_tokens"] == len(library.encode(r["text"] or "", add_special_tokens=False).ids) for r in got)
    clashing = documents(rows).withColumnRenamed("n_chars", "n_tokens")
    assert with_token_counts(clashing, TOKENIZER).columns == clashing.columns
    assert with_token_counts(clashing.where("false"), TOKENIZER).count() == 0


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names the folder of tokenizer files")
def test_known_words_of_any_script_are_not_merged(monkeypatch):
    from tokenizers import Tokenizer
    library, asked = Tokenizer.from_file(TOKENIZER), []
    counter = TokenCounter(read_tokenizer(TOKENIZER), single_token_strings(library))
    merge = counter._library_count
    monkeypatch.setattr(counter, "_library_count", lambda text: asked.append(text) or merge(text))
    for text in ("the house 🙂 is very old。 " * 2000, "مرحبا بالعالم the house", "शब्द और the house", "the<|endoftext|> house <|endoftext|>"):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)
    assert asked and all(len(piece.split()) <= 1 for piece in asked) and len(asked) == len(set(asked))


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names the folder of tokenizer files")
def test_settled_characters_split_as_in_the_library():
    import regex
    from tokenizers import Tokenizer
    split = Tokenizer.from_file(TOKENIZER).pre_tokenizer
    settled = regex.compile(f"[{SETTLED}]")
    for code in [*range(0x3100), *range(0x4E00, 0xD7A4, 17)]:
        if settled.match(chr(code)):
            text = f"a{chr(code)}1{chr(code)}!{chr(code)} {chr(code)}"
            assert [s for _, s in split.pre_tokenize_str(text)] == [m.span() for m in regex.finditer(SPLIT_PATTERN, text)], hex(code)
