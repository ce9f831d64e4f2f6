"""Removal of passages that an earlier document already holds.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Documents are cut into overlapping fragments so
that every such string lies whole in one fragment, and each fragment goes to
the shard named by the smallest k-gram hash inside it: all places of a string
meet in one shard.  Of equal fragments in one stretch of the input only the
smallest document's travel: the others are repeats from end to end, whatever
the rest of the corpus holds, so a passage in very many documents does not fill
its shard.  A shard drops fragments whose k-gram has the same text
beside it in no other document, collapses equal fragments, sorts the suffixes of the rest and reads the
repeats off the common prefixes of neighbours.  A suffix array has a bounded
size; a k-gram with more text than that spans several arrays, which are merged
by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.suffix_array import common_prefixes, find_strings, packed_words, suffix_order
from tallyloom.llm.text_blocks import SpanHasher, limit_batches, returning_memory, sliding_minimum, text_blocks

GRAM_BYTES = 12
SHARD_TEXT_BYTES = 4 << 20      # document text behind each shard
ARRAY_BYTES = 1 << 18           # text under one suffix array
SEND_BYTES = 16 << 20           # document text whose fragments are packed together
NO_ID = np.iinfo(np.int64).max  # stands for a null id, which no other id exceeds
FIELDS = (("doc", np.int64), ("key", np.uint32), ("start", np.uint32), ("windows", np.uint32))
FRAGMENTS = "shard int, text binary, " + ", ".join(f"{name} binary" for name, _ in FIELDS)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the given ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def cut_fragments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of ``length``-byte strings, smallest k-gram hash and hash of
    the whole text of each fragment: a run of strings with the same smallest k-gram."""
    hasher = SpanHasher(data)
    grams = hasher.all_of_length(GRAM_BYTES)
    smallest = sliding_minimum(grams, length - GRAM_BYTES + 1)
    if not len(smallest):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    whole = np.zeros(len(smallest) + 1, bool)
    new = np.append(True, smallest[1:] != smallest[:-1])
    whole[:-1] = True
    for edge in offsets[1:-1]:
        whole[max(edge - length + 1, 0):edge] = False
    inner = offsets[1:-1]
    new[inner[inner < len(new)]] = True
    opens = whole[:-1] & (new | ~np.append(False, whole[:-2]))
    starts = np.flatnonzero(opens)
    closes = np.flatnonzero(whole[:-1] & (np.append(new[1:], True) | ~whole[1:]))
    return starts, closes - starts + 1, smallest[starts], hasher.hashes(starts, closes + length)


def _held_earlier(same: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has a fragment with the same hash."""
    order = np.lexsort((docs, same))
    heads = np.flatnonzero(np.append(True, same[order][1:] != same[order][:-1]))
    least = np.repeat(docs[order][heads], np.diff(np.append(heads, len(order))))
    earlier = np.zeros(len(docs), bool)
    earlier[order] = least < docs[order]
    return earlier


def _joined(starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of the spans, those that overlap put together; they
    come in order, and so do their ends."""
    new = np.append(True, (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1]))
    return starts[new], ends[np.append(new[1:], True)], rows[new]


def _squeezed(data: bytes, codec: pa.Codec) -> bytes:
    return np.int64(len(data)).tobytes() + codec.compress(data, asbytes=True)


def _expanded(data: bytes, codec: pa.Codec) -> bytes:
    return codec.decompress(data[8:], int(np.frombuffer(data[:8], np.int64)[0]), asbytes=True)


def _pack(text: np.ndarray, fields: dict[str, np.ndarray], codec: pa.Codec) -> list[bytes]:
    """The fragments' bytes and each of their fields, compressed one by one."""
    fields = fields | {"doc": np.diff(fields["doc"], prepend=0)}
    return [_squeezed(np.ascontiguousarray(values).tobytes(), codec)
            for values in (text, *(fields[name].astype(kind) for name, kind in FIELDS))]


def _unpack(packed: list[bytes], codec: pa.Codec) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    text, *values = (_expanded(data, codec) for data in packed)
    fields = {name: np.frombuffer(data, kind) for (name, kind), data in zip(FIELDS, values)}
    return np.frombuffer(text, np.uint8), fields | {"doc": np.cumsum(fields["doc"])}


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring batches joined to about ``SEND_BYTES``: longer runs of
    fragments compress better."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SEND_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _send_fragments(length: int, shards: int):
    @returning_memory
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=6)
        for batch in _gathered(batches):
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            keys = batch.column(1).to_numpy()
            for begin, end, data, offsets in text_blocks(batch.column(2), SEND_BYTES):
                starts, windows, hashes, same = (np.concatenate(x) for x in zip(*_cut_in_pieces(data, offsets, length)))
                if not len(starts):
                    continue
                rows = np.searchsorted(offsets, starts, side="right") - 1
                gone = _held_earlier(same, ids[begin:end][rows])
                if gone.any():                    # settled here; an empty text tells them from fragments
                    first, last, row = _joined(starts[gone], (starts + windows + length - 1)[gone], rows[gone])
                    settled = _pack(data[:0], {
                        "doc": ids[begin:end][row], "key": keys[begin:end][row], "start": first - offsets[row],
                        "windows": last - first - length + 1}, codec)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(keys[begin:end].sum() % shards)], pa.int32()), *(pa.array([x], pa.binary()) for x in settled)],
                        names=["shard", "text", *(name for name, _ in FIELDS)])
                    starts, windows, hashes = starts[~gone], windows[~gone], hashes[~gone]
                to = (hashes % np.uint64(shards)).astype(np.int32)
                order = np.argsort(to, kind="stable")
                starts, windows, to = starts[order], windows[order], to[order]
                rows = np.searchsorted(offsets, starts, side="right") - 1
                first = np.flatnonzero(np.append(True, to[1:] != to[:-1]))
                packed = []
                for a, b in zip(first, np.append(first[1:], len(to))):
                    row = rows[a:b]
                    packed.append(_pack(data[_ranges(starts[a:b], windows[a:b] + length - 1)], {
                        "doc": ids[begin:end][row], "key": keys[begin:end][row], "start": starts[a:b] - offsets[row],
                        "windows": windows[a:b]}, codec))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to[first]), *(pa.array(column, pa.binary()) for column in zip(*packed))],
                    names=["shard", "text", *(name for name, _ in FIELDS)])
    return send


def _cut_in_pieces(data: np.ndarray, offsets: np.ndarray, length: int):
    """Fragments of a large block, cut a few documents at a time to stay in cache."""
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data)])
    for begin, _, part, inner in text_blocks(texts):
        starts, *others = cut_fragments(part, inner, length)
        yield starts + offsets[begin], *others


def smallest_documents(text: np.ndarray, starts: np.ndarray, windows: np.ndarray, docs: np.ndarray,
                       groups: np.ndarray, length: int, largest: int = ARRAY_BYTES) -> np.ndarray:
    """For each string of each fragment, the smallest document that holds it.

    Fragments come sorted by group; equal strings are always in one group.
    """
    sizes = windows + length - 1
    ends = np.cumsum(sizes)
    result = np.zeros(windows.sum(), np.int64)
    placed = np.cumsum(windows) - windows
    arrays: list[tuple] = []
    first = 0
    while first < len(starts):
        end = max(int(np.searchsorted(ends, ends[first] - sizes[first] + largest, side="right")), first + 1)
        shard = text[_ranges(starts[first:end], sizes[first:end])]
        if len(shard) > largest:                      # one fragment, longer than an array may be
            shard_parts = _long_fragment(shard, length, largest)
        else:
            shard_parts = [(shard, np.zeros(1, np.int64))]
        for part, shift in shard_parts:
            if len(shard_parts) == 1:
                inside = _ranges(ends[first:end] - sizes[first:end] - (ends[first] - sizes[first]), windows[first:end])
                owner = np.repeat(docs[first:end], windows[first:end])
                slots = np.arange(placed[first], placed[first] + len(inside))
            else:
                inside = np.arange(len(part) - length + 1)
                owner = np.full(len(inside), docs[first])
                slots = placed[first] + int(shift[0]) + inside
            order = suffix_order(part, length)
            repeats = common_prefixes(part, order, length) >= length
            classes = np.cumsum(~repeats) - 1
            place = np.full(len(part), -1)
            place[inside] = np.arange(len(inside))
            kept = place[order] >= 0
            order, classes = order[kept], classes[kept]
            heads = np.flatnonzero(np.append(True, classes[1:] != classes[:-1]))
            least = np.minimum.reduceat(owner[place[order]], heads)
            group = np.repeat(groups[first:end], windows[first:end])[place[order[heads]]] if len(shard_parts) == 1 else np.full(len(heads), groups[first])
            entry = [groups[first], groups[end - 1], packed_words(part), order[heads], least,
                     slots[place[order]], np.diff(np.append(heads, len(order)))]
            for other in reversed(arrays):            # arrays that hold the same group
                if other[1] < entry[0]:
                    break
                mine = np.flatnonzero(group == groups[first])
                found = find_strings(other[2], other[3], entry[2], entry[3][mine], length)
                mine, found = mine[found >= 0], found[found >= 0]
                entry[4][mine] = other[4][found] = np.minimum(entry[4][mine], other[4][found])
            arrays = [a for a in arrays if _settled(a, groups[end - 1], result)] + [tuple(entry)]
        first = end
    for entry in arrays:
        _settled(entry, None, result)
    return result


def _long_fragment(text: np.ndarray, length: int, largest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Overlapping parts of a fragment, with their first string's number."""
    step = largest - length + 1
    return [(text[at:at + largest], np.array([at])) for at in range(0, len(text) - length + 1, step)]


def _settled(entry: tuple, group, result: np.ndarray) -> bool:
    """Write an array's answers once no later one can hold its last group;
    true while it is still needed."""
    if group is not None and entry[1] >= group:
        return True
    result[entry[5]] = np.repeat(entry[4], entry[6])
    return False


def _find_repeats(length: int):
    @returning_memory
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, texts, fields = pa.Codec("zstd"), [], []
        for batch in batches:
            for packed in zip(*batch.columns[1:]):
                text, field = _unpack([data.as_py() for data in packed], codec)
                if not len(text):
                    start = field["start"].astype(np.int64)
                    yield _spans(field["doc"], field["key"], start, start + field["windows"] + length - 1)
                    continue
                texts.append(text)
                fields.append(field | _contexts(text, field["windows"].astype(np.int64) + length - 1, length))
        if not texts:
            return
        shift = np.cumsum([0, *map(len, texts)])
        for field, by in zip(fields, shift):
            field["at"] = field["at"] + by
        text = np.concatenate(texts)
        del texts
        beside = np.concatenate([f.pop("beside") for f in fields])
        count = np.cumsum([0, *(len(f["doc"]) for f in fields)])
        owner = np.concatenate([f.pop("owner") + by for f, by in zip(fields, count)])
        field = {name: np.concatenate([f[name] for f in fields]) for name in fields[0]}
        del fields
        shared = np.zeros(len(field["doc"]), bool)
        shared[owner[_in_several(beside, field["doc"][owner])]] = True
        del beside, owner
        order = np.flatnonzero(shared)
        order = order[np.lexsort((field["doc"][order], field["same"][order], field["group"][order]))]
        if not len(order):
            return
        field = {name: values[order] for name, values in field.items()}
        new = np.append(True, (field["same"][1:] != field["same"][:-1]) | (field["group"][1:] != field["group"][:-1]))
        kind, first = np.cumsum(new) - 1, np.flatnonzero(new)
        windows = field["windows"].astype(np.int64)
        least = smallest_documents(text, field["at"][first], windows[first], field["doc"][first],
                                   field["group"][first], length)
        base = (np.cumsum(windows[first]) - windows[first])[kind]
        for a in range(0, len(kind), 1 << 16):
            part = slice(a, a + (1 << 16))
            size = windows[part]
            gone = least[_ranges(base[part], size)] < np.repeat(field["doc"][part], size)
            edge = np.cumsum(size) - size
            begins, closes = gone.copy(), gone.copy()
            begins[1:] &= ~gone[:-1]
            closes[:-1] &= ~gone[1:]
            begins[edge] = gone[edge]
            closes[(edge + size - 1)] = gone[edge + size - 1]
            begins, closes = np.flatnonzero(begins), np.flatnonzero(closes)
            owner = np.searchsorted(edge, begins, side="right") - 1
            start = field["start"][part].astype(np.int64)[owner] - edge[owner]
            ids = field["doc"][part][owner]
            yield _spans(ids, field["key"][part][owner], start + begins, start + closes + length)
    return find


def _spans(ids: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, mask=ids == NO_ID), pa.array(keys.astype(np.int64)),
         pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32))],
        names=["doc_id", "text_key", "start", "end"])


def _contexts(text: np.ndarray, sizes: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Place, smallest k-gram and hash of each fragment, and the hashes of each
    such k-gram with the text before or after it.

    A string of ``length`` bytes around the k-gram reaches at least half of the
    remaining bytes to one side, so equal strings have an equal hash here.
    """
    hasher = SpanHasher(text)
    grams = np.append(hasher.all_of_length(GRAM_BYTES), np.zeros(GRAM_BYTES, np.uint64))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    smallest = np.minimum.reduceat(grams, np.stack([starts, ends - GRAM_BYTES + 1], axis=1).ravel())[::2]
    places = np.flatnonzero(grams[:len(text)] == np.repeat(smallest, sizes))
    owner = np.searchsorted(ends, places, side="right")
    side = (length - GRAM_BYTES + 1) // 2
    left = places - side >= starts[owner]
    right = places + GRAM_BYTES + side <= ends[owner]
    return {"at": starts, "group": smallest, "same": hasher.hashes(starts, ends),
            "beside": np.append(hasher.hashes(places[left] - side, places[left] + GRAM_BYTES),
                                hasher.hashes(places[right], places[right] + GRAM_BYTES + side) + np.uint64(1)),
            "owner": np.append(owner[left], owner[right])}


def _in_several(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Places of the hashes that stand in more than one document."""
    order = np.argsort(hashes)
    hashes, docs = hashes[order], docs[order]
    if not len(order):
        return order
    heads = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    several = np.minimum.reduceat(docs, heads) != np.maximum.reduceat(docs, heads)
    return order[np.repeat(several, np.diff(np.append(heads, len(order))))]


def repeated_spans(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text_key, start, end)``: byte spans to remove, which may overlap.

    ``text_key`` is the low half of the text's hash and tells apart rows that
    share an id.  Rows with equal ids never remove each other's text.  A null
    id counts as larger than all others.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), _text_key(text).alias("text_key"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHARD_TEXT_BYTES + 1)
    return (rows.mapInArrow(_send_fragments(length, shards), FRAGMENTS)
            .repartitionById(shards, F.col("shard"))
            .mapInArrow(_find_repeats(length), "doc_id long, text_key long, start int, end int"))


def _text_key(text: str):
    return F.xxhash64(text).bitwiseAND(0xFFFFFFFF)


def _without(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The text outside the spans and the number of maximal removed runs."""
    kept, runs, until = [], 0, 0
    reached = -1
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > reached:
            kept.append(text[until:start])
            runs += 1
        reached = until = max(reached, end)
    kept.append(text[until:])
    return b"".join(kept), runs


def without_repeats(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text",
                    kept: str = "kept", runs: str = "removed_runs", as_text: bool = False) -> DataFrame:
    """``docs`` with the bytes of each text that no earlier document repeats.

    Texts are UTF-8 bytes and matched whole; strings are judged on the input,
    not on what is left of it, and never cross documents.  A null text is
    empty.  Columns ``kept`` (binary) and ``runs`` (maximal removed runs) are
    added, replacing columns of those names; every row stays.  With ``as_text``
    the remaining bytes are decoded, without characters cut in two.
    """
    kind = pa.string() if as_text else pa.binary()

    @F.arrow_udf("binary")
    @returning_memory
    def squeeze(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = pa.Codec("zstd")
        for texts in batches:
            yield pa.array([t if t is None else _squeezed(t, codec) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    @F.arrow_udf(f"struct<text:string,kept:{kind},runs:int>")
    @returning_memory
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        codec = pa.Codec("zstd")
        for texts, spans in batches:
            texts = [t if t is None else _expanded(t, codec) for t in texts.to_pylist()]
            results = [_without(t or b"", s.as_py() or []) for t, s in zip(texts, spans)]
            yield pa.StructArray.from_arrays(
                [pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array([k.decode(errors="ignore") if as_text else k for k, _ in results], kind),
                 pa.array([n for _, n in results], pa.int32())], ["text", "kept", "runs"])

    spans = (repeated_spans(docs, length, doc_id, text).groupBy("doc_id", "text_key")
             .agg(F.collect_set(F.struct("start", "end")).alias("__spans"))      # rows with one id and text find the same spans
             .select(F.col("doc_id").alias("__doc"), F.col("text_key").alias("__key"), "__spans"))
    # The texts cross the shuffle compressed.
    sent = docs.withColumn("__text_key", _text_key(text)).withColumn(text, squeeze(F.col(text)))
    joined = sent.join(spans, F.col(doc_id).cast("long").eqNullSafe(F.col("__doc")) & (F.col("__text_key") == F.col("__key")), "left")
    return (joined.withColumn("__cut", cut(F.col(text), F.col("__spans"))).withColumn(text, F.col("__cut.text"))
            .withColumn(kept, F.col("__cut.kept")).withColumn(runs, F.col("__cut.runs"))
            .drop("__text_key", "__doc", "__key", "__spans", "__cut"))
