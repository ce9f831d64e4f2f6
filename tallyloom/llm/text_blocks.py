"""Text columns as flat byte arrays, with word spans and rolling hashes.

Arrow keeps a text column as one run of UTF-8 bytes plus row offsets, so numpy
can work on many documents at once without building a Python string for each.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_ROWS = 1000
BLOCK_BYTES = 1 << 18       # numpy needs some dozen times as much while it works on a block
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

# Letters and every byte of a multi-byte character; all else is a word border.
LETTER = np.zeros(256, np.uint8)
LETTER[97:123] = np.arange(97, 123)
LETTER[128:] = np.arange(128, 256)


def limit_batches(spark: SparkSession) -> None:
    """Send at most ``BATCH_ROWS`` rows at a time to Python from here on.

    Spark's own limit counts rows, whatever their size, and suits short ones.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def returning_memory(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work``, followed by giving freed memory back to the system.

    Spark keeps a task's Python process for later tasks.  Arrow and the C
    library hold on to what was freed in it, up to half of the process, while
    other processes of the executor need room.
    """
    @wraps(work)
    def run(batches):
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)   # only some C libraries have it
        if trim:
            trim(0)
    return run


def lower_ascii_table() -> np.ndarray:
    """Byte -> byte, with A-Z mapped to a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES,
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first_row, end_row, bytes, offsets)`` for runs of whole texts.

    A run holds about ``limit`` bytes, or one text if that is longer; a null
    counts as an empty text.  ``offsets`` starts at 0 and has one entry more
    than there are rows.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray,
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of ``in_word`` bytes; a run
    never crosses from one text into the next."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = in_word[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = edges[edges > 0] - 1
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, MULTIPLIER, np.uint64)
    down = np.full(size, INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """A fresh uint64 array whose bits all depend on all bits of ``x``."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class SpanHasher:
    """64-bit hashes of any spans of one array, each in constant time.

    Equal spans have equal hashes wherever they stand.
    """

    def __init__(self, values: np.ndarray):
        size = len(values) + 1
        self._up, self._down = _powers(1 << max(12, (size - 1).bit_length()))
        self._sums = np.zeros(size, np.uint64)
        terms = values.astype(np.uint64)
        terms += np.uint64(1)
        terms *= self._up[:size - 1]
        np.cumsum(terms, out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def all_of_length(self, length: int) -> np.ndarray:
        """The hash of the span of ``length`` that starts at each place."""
        count = len(self._sums) - length
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mixed((self._sums[length:] - self._sums[:count]) * self._down[:count])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours, by doubling."""
    if len(values) < width:
        return values[:0]
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def letter_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first_row, end_row, letters, rows)`` of lower-cased texts.

    Every run of other characters is one border (0), and so is each end of a
    text; ``rows`` gives the text, counted from ``first_row``, of each byte.
    """
    for begin, end, _, _ in text_blocks(texts):
        lowered = pc.utf8_lower(texts.slice(begin, end - begin).fill_null(""))
        (_, _, data, offsets), = text_blocks(pc.binary_join_element_wise(" ", lowered, " ", ""), 1 << 62)
        letters = LETTER[data]
        keep = letters != 0
        keep[1:] |= letters[:-1] != 0
        keep[offsets[:-1]] = True
        yield begin, end, letters[keep], np.repeat(np.arange(end - begin), np.add.reduceat(keep, offsets[:-1], dtype=np.int64))


def letter_grams(letters: np.ndarray, rows: np.ndarray, sizes: tuple[int, ...],
                 ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the ``sizes``, hashes of the n-grams, and for every run of so many
    bytes within one text the place of its hash and its row.

    Texts repeat their n-grams, so each run of the longest size is hashed once for
    all sizes.  A shorter n-gram has several places if different bytes follow it.
    """
    longest = max(sizes)
    hasher = SpanHasher(np.append(letters, np.zeros(longest - 1, np.uint8)))
    each, found = pd.factorize(hasher.all_of_length(longest))
    start = np.zeros(len(found), np.int64)
    start[each] = np.arange(len(each))      # one of the places where it stands
    for size in sizes:
        whole = rows[:max(len(rows) - size + 1, 0)] == rows[size - 1:]
        yield hasher.hashes(start, start + size), each[:len(whole)][whole], rows[:len(whole)][whole]
