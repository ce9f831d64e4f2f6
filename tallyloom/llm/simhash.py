"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint takes each of its 64 bits by majority over the hashes of
its word shingles, so texts that share most shingles differ in few bits.  To
find fingerprints within a few bits of each other, the distances of every
fingerprint to a set of reference fingerprints are computed once.  Two
fingerprints within distance k have distances to any reference that differ by
k at most; a pair is discarded as soon as one coordinate differs by more, and
only survivors are compared bit by bit.

The work is dealt out by parts of the fingerprint: cut into k + 3 blocks, two
near fingerprints have three blocks in common, whichever bits differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.components import connected_components
from tallyloom.llm.text_blocks import limit_batches, lower_ascii_table, returning_memory, text_blocks, word_spans
from tallyloom.session import materialized

SEED = 42
REFERENCES = np.random.default_rng(SEED).integers(0, 1 << 64, 32, dtype=np.uint64)
SHARED_BLOCKS = 3
BLOCK_BITS_STEP = 1 << 16    # shingles whose bits are unpacked at a time

LOWER = lower_ascii_table()
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[9:14] = NOT_SPACE[32] = False


def _shingle_spans(starts, ends, rows, size) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each run of ``size`` words, or of all words of a
    text that has fewer."""
    count = len(rows)
    full = np.flatnonzero(rows[:max(count - size + 1, 0)] == rows[size - 1:])
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if count else np.zeros(0, np.int64)
    last = np.append(first[1:], count) - 1 if count else first
    short = last - first + 1 < size
    begin, finish = np.append(full, first[short]), np.append(full + size - 1, last[short])
    order = np.argsort(begin, kind="stable")
    begin, finish = begin[order], finish[order]
    return starts[begin], ends[finish], rows[begin]


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """64-bit fingerprint of each whole text; 0 for a text without words."""
    from xxhash import xxh64_intdigest
    result = np.zeros(len(texts), np.uint64)
    for begin, end, data, offsets in text_blocks(texts):
        data = LOWER[data]
        starts, ends, rows = word_spans(data, offsets, NOT_SPACE)
        sizes = ends - starts
        joined = np.full(sizes.sum() + len(sizes), 32, np.uint8)
        joined[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = data[NOT_SPACE[data]]
        places = np.cumsum(sizes + 1) - sizes - 1
        starts, ends, rows = _shingle_spans(places, places + sizes, rows, shingle_words)
        if not len(rows):
            continue
        joined = joined.tobytes()
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())),
                             np.uint64, len(rows))
        ones = np.zeros((end - begin, 64), np.int64)
        for at in range(0, len(rows), BLOCK_BITS_STEP):
            part, owner = hashes[at:at + BLOCK_BITS_STEP], rows[at:at + BLOCK_BITS_STEP]
            bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            new = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            ones[owner[new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int64)
        majority = 2 * ones > np.bincount(rows, minlength=end - begin)[:, None]
        result[begin:end] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return result


def block_masks(max_distance: int) -> list[int]:
    """Bit masks, one of which covers equal bits in any two fingerprints that
    differ in ``max_distance`` bits at most."""
    blocks = max_distance + SHARED_BLOCKS
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, SHARED_BLOCKS)]


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        above = parent[nodes]
        if (above == nodes).all():
            return nodes
        nodes = above


def near_links(groups: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of one group within reach of each other.

    One link per fingerprint at most, to its chain's first, however many near
    pairs there are.
    """
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    order = np.lexsort((table[:, 0], groups))
    groups, prints, table = groups[order], prints[order], np.ascontiguousarray(table[order].T)
    parent = np.arange(len(prints))
    left, step = parent[:-1], 1
    while len(left):
        # Sorted by the first coordinate: once it is too far, so is the rest.
        left = left[left + step < len(prints)]
        right = left + step
        left = left[(groups[left] == groups[right]) & (table[0][right] - table[0][left] <= max_distance)]
        near = left
        for row in table[1:]:
            near = near[np.abs(row[near + step] - row[near]) <= max_distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_distance]
        a, b = near, near + step
        while len(a):
            a, b = _roots(parent, a), _roots(parent, b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        step += 1
    roots = _roots(parent, np.arange(len(prints)))
    linked = np.flatnonzero(roots != np.arange(len(prints)))
    return prints[linked], prints[roots[linked]]


def _link_groups(max_distance: int):
    @returning_memory
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_groups, held_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(groups, prints):
            a, b = near_links(groups, prints, max_distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:   # sorted by group; the last one may go on in the next batch
            groups = np.append(held_groups, batch.column(0).to_numpy())
            prints = np.append(held_prints, batch.column(1).to_numpy().view(np.uint64))
            if not len(groups):
                continue
            whole = int(np.searchsorted(groups, groups[-1]))
            if whole:
                yield links(groups[:whole], prints[:whole])
            held_groups, held_prints = groups[whole:], prints[whole:]
        if len(held_groups):
            yield links(held_groups, held_prints)
    return link


def link_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of ``prints(print)`` that
    join every two values within ``max_distance`` bits, directly or in steps."""
    keys = F.array(*[F.struct(F.xxhash64(F.col("print").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)), F.lit(i)).alias("group"))
                     for i, mask in enumerate(block_masks(max_distance))])
    dealt = prints.select(F.explode(keys).alias("key"), "print").select("key.group", "print")
    return (dealt.repartition("group").sortWithinPartitions("group")
            .mapInArrow(_link_groups(max_distance), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text_key, fingerprint, component_id, representative)`` for
    every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits.  Rows are in one component if a
    chain of fingerprints, each within ``max_distance`` bits of the next, leads
    from one to the other; ``component_id`` is the smallest id in it, null if
    all are null.  The representative is the row with that id (and the smallest
    ``text_key``, the text's hash, if several share the id; exact repeats of it
    are marked as well).  Texts without words, null ones included, share
    fingerprint 0.  A text with fewer than ``shingle_words`` words is one
    shingle.  Copies meet as one fingerprint, so a group of any size costs one
    comparison.
    """
    spark = docs.sparkSession
    limit_batches(spark)

    @F.arrow_udf("long")
    @returning_memory
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(fingerprints(texts, shingle_words).view(np.int64))

    rows = materialized(spark, docs.select(
        F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("doc_id"),
                 F.xxhash64(text).alias("text_key")).alias("row"), fingerprint(F.col(text)).alias("print")))
    first = rows.groupBy("print").agg(F.min("row").alias("first"))
    components = connected_components(link_fingerprints(first.select("print"), max_distance))
    chains = first.join(components, first["print"] == components["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("chain"))
    smallest = chains.groupBy("chain").agg(F.min("first").alias("smallest"))
    return (rows.join(chains.join(smallest, "chain").select("print", "smallest"), "print")
            .select("row.doc_id", "row.text_key", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    F.col("smallest.doc_id").alias("component_id"), F.col("row").eqNullSafe(F.col("smallest")).alias("representative")))
