"""Benchmark passages inside documents, found by winnowing.

Of every run of overlapping word k-grams that fits one window, the k-gram with
the smallest hash is kept as a fingerprint.  Two texts that share a whole window
keep the same k-gram there, so joining the fingerprints of both sides misses no
shared window.  Each hit is then extended word by word in both directions and
counts only if the common run fills a window.

An item shorter than a window has no such run.  It is found by its first words,
looked up at every place of a document, and must occur as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.text_blocks import (
    SpanHasher, limit_batches, lower_ascii_table, returning_memory, sliding_minimum, text_blocks,
    word_spans)
from tallyloom.session import materialized

GRAM_WORDS = 5
FILTER_BITS = 23             # the filter sent to the tasks has 2 ** 23 bits, whatever the benchmark's size

LOWER = lower_ascii_table()
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash (never 0) and row of each word."""
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, IN_WORD)
    return SpanHasher(data).hashes(starts, ends) | np.uint64(1), rows


def _gram_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each place on, and whether they are of one text."""
    hashes = SpanHasher(words).all_of_length(size) + np.uint64(size)
    return hashes, rows[:len(hashes)] == rows[size - 1:]


def winnowed(grams: np.ndarray, rows: np.ndarray, window: int) -> np.ndarray:
    """Places of the k-grams that are the smallest of a whole window."""
    width = window - GRAM_WORDS + 1
    smallest = sliding_minimum(grams, width)
    whole = rows[:len(smallest)] == rows[window - 1:][:len(smallest)]
    kept = np.zeros(len(grams), bool)
    for step in range(width):
        kept[step:step + len(smallest)] |= whole & (grams[step:step + len(smallest)] == smallest)
    return np.flatnonzero(kept)


def _contexts(words: np.ndarray, rows: np.ndarray, places: np.ndarray, window: int) -> np.ndarray:
    """Words around each place, from ``window - GRAM_WORDS`` before it to
    ``window`` after it; 0 beyond the text."""
    around = places[:, None] + np.arange(GRAM_WORDS - window, window)
    inside = np.clip(around, 0, len(words) - 1)
    return np.where((around == inside) & (rows[inside] == rows[places][:, None]), words[inside], np.uint64(0))


def _binary(contexts: np.ndarray) -> pa.Array:
    size = contexts.shape[1] * 8
    return pa.Array.from_buffers(pa.binary(), len(contexts), [
        None, pa.py_buffer((np.arange(len(contexts) + 1) * size).astype(np.int32).tobytes()),
        pa.py_buffer(contexts.tobytes())])


def _item_fingerprints(window: int):
    @returning_memory
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, data, offsets in text_blocks(batch.column(1)):
                words, rows = _words(data, offsets)
                if not len(words):
                    continue
                sizes = np.bincount(rows)[rows]
                first = np.append(True, rows[1:] != rows[:-1])
                grams, _ = _gram_hashes(words, rows, GRAM_WORDS)
                places = winnowed(grams, rows, window) if len(words) >= window else np.zeros(0, np.int64)
                found = [(places, grams[places], np.zeros(len(places), np.int32), np.full(len(places), GRAM_WORDS))]
                for size in range(1, GRAM_WORDS + 1):
                    grams, _ = _gram_hashes(words, rows, size)
                    short = (sizes == size) if size < GRAM_WORDS else (sizes >= size) & (sizes < window)
                    places = np.flatnonzero(first & short)
                    found.append((places, grams[places], sizes[places].astype(np.int32), np.full(len(places), size)))
                places, grams, whole, used = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(begin + rows[places])), pa.array(grams.view(np.int64)),
                     pa.array(whole), pa.array(used.astype(np.int32)), _binary(_contexts(words, rows, places, window))],
                    names=["item_id", "gram", "whole", "used", "item_words"])
    return fingerprint


def _document_fingerprints(window: int, lookup, short_sizes: list[int]):
    mask = np.uint64((1 << FILTER_BITS) - 1)

    @returning_memory
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = lookup.value
        for batch in batches:
            for begin, end, data, offsets in text_blocks(batch.column(2)):
                words, rows = _words(data, offsets)
                found = []
                if len(words) >= window:
                    grams, _ = _gram_hashes(words, rows, GRAM_WORDS)
                    places = winnowed(grams, rows, window)
                    found.append((places, grams[places]))
                for size in short_sizes:
                    grams, whole = _gram_hashes(words, rows, size)
                    places = np.flatnonzero(whole)
                    found.append((places, grams[places]))
                places = np.concatenate([np.zeros(0, np.int64), *(p for p, _ in found)])
                grams = np.concatenate([np.zeros(0, np.uint64), *(g for _, g in found)])
                hit = listed[(grams & mask).astype(np.int64)]
                places, grams = places[hit], grams[hit]
                order = np.argsort(places, kind="stable")
                places, grams = places[order], grams[order]
                sizes = np.bincount(rows, minlength=end - begin)
                first = np.cumsum(sizes) - sizes
                owners = rows[places]
                ends = np.append(0, np.cumsum(np.bincount(owners, minlength=end - begin)))
                contexts = _contexts(words, rows, places, window) if len(places) else np.zeros((0, 1), np.uint64)
                hits = pa.StructArray.from_arrays(
                    [pa.array((places - first[owners]).astype(np.int32)), pa.array(grams.view(np.int64)), _binary(contexts)],
                    ["place", "gram", "doc_words"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[begin:end], batch.column(1)[begin:end], pa.array(sizes.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), hits)],
                    names=["doc_id", "text_key", "n_words", "hits"])
    return fingerprint


def _extended(window: int):
    """Keep joined fingerprints whose common run fills a window (or holds the
    whole short item) and give the run's first and end word."""
    before = window - GRAM_WORDS

    @returning_memory
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            place, whole = (batch.column(name).to_numpy() for name in ("place", "whole"))
            doc, item = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
                         for name in ("doc_words", "item_words"))
            differs = np.pad((doc != item) | (doc == 0), ((0, 0), (1, 1)), constant_values=True)
            left = differs[:, before::-1].argmax(axis=1)
            right = differs[:, before + 1:].argmax(axis=1)
            left[whole > 0] = 0
            right = np.where(whole > 0, np.where(right >= whole, whole, 0), right)
            found = np.flatnonzero(np.where(whole > 0, right > 0, left + right >= window))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name).take(pa.array(found)) for name in ("doc_id", "text_key", "item_id")),
                 pa.array((place - left)[found].astype(np.int32)), pa.array((place + right)[found].astype(np.int32))],
                names=["doc_id", "text_key", "item_id", "start", "end"])
    return extend


def _covered(spans: Column) -> Column:
    """Number of places in a sorted array of ``(start, end)`` spans."""
    zero = F.struct(F.lit(0).cast("long").alias("size"), F.lit(0).alias("until"))
    return F.aggregate(
        spans, zero,
        lambda seen, span: F.struct(
            (seen["size"] + F.greatest(span["end"] - F.greatest(span["start"], seen["until"]), F.lit(0))).alias("size"),
            F.greatest(seen["until"], span["end"]).alias("until")),
        lambda seen: seen["size"])


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13,
                      doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``(doc_id, text_key, n_words, n_hit, spans, items)`` for every row of ``docs``.

    ``spans`` are the runs of document words, as (first, end) places, that an
    item's window of ``window`` words covers, ``n_hit`` the words in them and
    ``items`` the sorted ids of the items found.  Words are runs of letters,
    digits and non-ASCII characters, A-Z in lower case.  Null texts have no
    words; items without words are never found; repeated items count once.
    ``text_key`` is the text's hash: with ``doc_id`` it tells rows apart that
    share an id.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    known = materialized(spark, items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).mapInArrow(
        _item_fingerprints(window),
        f"item_id {items.schema[item_id].dataType.simpleString()}, gram long, whole int, used int, item_words binary"))
    short_sizes = [row["used"] for row in known.where("whole > 0").select("used").distinct().collect()]
    place = F.col("gram").bitwiseAND((1 << FILTER_BITS) - 1)
    marks = (known.groupBy(F.shiftright(place, 5).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(gram & 31 as int))")).alias("bits")).toPandas())
    listed = np.zeros((1 << FILTER_BITS) // 32, np.uint32)
    listed[marks["word"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64)
    lookup = spark.sparkContext.broadcast(np.unpackbits(listed.view(np.uint8), bitorder="little").astype(bool))

    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = materialized(spark, docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text")).mapInArrow(
        _document_fingerprints(window, lookup, short_sizes),
        f"doc_id {id_type}, text_key long, n_words long, hits array<struct<place:int,gram:long,doc_words:binary>>"))
    joined = rows.select("doc_id", "text_key", F.inline("hits")).join(known, "gram")
    runs = joined.select("doc_id", "text_key", "item_id", "place", "whole", "doc_words", "item_words").mapInArrow(
        _extended(window), f"doc_id {id_type}, text_key long, item_id {known.schema['item_id'].dataType.simpleString()}, start int, end int")
    found = (runs.groupBy("doc_id", "text_key")
             .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
                  F.array_sort(F.collect_set("item_id")).alias("items"))
             .select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "spans", "items"))
    none = F.array()
    return (rows.select("doc_id", "text_key", "n_words")
            .join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
            .select("doc_id", "text_key", "n_words", F.coalesce(_covered(F.col("spans")), F.lit(0)).alias("n_hit"),
                    F.coalesce("spans", none.cast(found.schema["spans"].dataType)).alias("spans"),
                    F.coalesce("items", none.cast(found.schema["items"].dataType)).alias("items")))
