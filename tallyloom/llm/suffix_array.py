"""Suffix arrays up to a fixed depth, in numpy."""

from __future__ import annotations

import numpy as np

INDEX_BITS = 21
LARGEST = (1 << INDEX_BITS) - 2      # so that two ranks and a place fit one 64-bit key


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` sorted by the ``depth`` bytes from each on.

    Larsson-Sadakane refinement: places are sorted by a few bytes, then again
    and again by the pair of their own rank and the rank of the place that many
    bytes further, which doubles the depth; groups of one are left alone.  Ties
    stay in text order.
    """
    size = len(text)
    assert size <= LARGEST
    known = min(5, depth)
    padded = np.append(text, np.zeros(known, np.uint8)).astype(np.uint64)
    keys = np.zeros(size, np.uint64)
    for step in range(known):
        keys = (keys << np.uint64(8)) | padded[step:step + size]
    bits, low = np.uint64(INDEX_BITS), np.uint64((1 << INDEX_BITS) - 1)
    keys = (keys << bits) | np.arange(size, dtype=np.uint64)
    keys.sort()
    order = (keys & low).astype(np.int64)
    ranks = np.zeros(size + depth, np.uint64)        # 0 beyond the end
    new = np.append(True, (keys[1:] >> bits) != (keys[:-1] >> bits))
    heads = np.maximum.accumulate(np.where(new, np.arange(size), 0))
    ranks[order] = heads + 1
    open_places = np.flatnonzero(~(new & np.append(new[1:], True)))
    while known < depth and len(open_places):
        step = min(known, depth - known)
        places = order[open_places]
        keys = (ranks[places] << (bits + bits)) | (ranks[places + step] << bits) | places.astype(np.uint64)
        keys.sort()
        places = (keys & low).astype(np.int64)
        order[open_places] = places
        new = np.append(True, (keys[1:] >> bits) != (keys[:-1] >> bits))
        ranks[places] = open_places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] + 1
        open_places = open_places[~(new & np.append(new[1:], True))]
        known += step
    return order


def packed_words(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one big-endian number (0 beyond the end)."""
    padded = np.append(text, np.zeros(8, np.uint8))
    return np.ndarray(len(text) + 1, ">u8", padded, strides=(1,)).astype(np.uint64)


def common_prefixes(text: np.ndarray, order: np.ndarray, enough: int) -> np.ndarray:
    """Common prefix of each place in ``order`` with the one before it, exact
    below ``enough``.

    Kasai's rule: if a place and its predecessor share h bytes, the next place
    shares h - 1 with the place after that predecessor.  Where that is its own
    predecessor too, the value follows without comparing; only the first place
    of such a chain is compared, 8 bytes at a time.
    """
    size = len(text)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    starts = np.append(True, (before[1:] != before[:-1] + 1) | (before[:-1] < 0))
    heads = np.flatnonzero(starts)
    needed = np.append(heads[1:], size) - heads + enough
    shared = np.zeros(len(heads), np.int64)
    words = packed_words(text)
    alive = np.flatnonzero(before[heads] >= 0)
    while len(alive):
        here, there = heads[alive] + shared[alive], before[heads[alive]] + shared[alive]
        inside = np.maximum(here, there) < size
        alive, here, there = alive[inside], here[inside], there[inside]
        differs = words[here] ^ words[there]
        same = np.where(differs == 0, 8, 0)
        some = differs != 0
        top = np.frexp((differs[some] >> np.uint64(11)).astype(np.float64))[1]
        low = np.frexp((differs[some] & np.uint64(2047)).astype(np.float64))[1]
        same[some] = (64 - np.where(top > 0, top + 11, low)) // 8
        shared[alive] = np.minimum(shared[alive] + same, size - np.maximum(heads[alive], before[heads[alive]]))
        alive = alive[(same == 8) & (shared[alive] < needed[alive])]
    chain = np.cumsum(starts) - 1
    return np.maximum(shared[chain] - (np.arange(size) - heads[chain]), 0)[order]


def find_strings(words: np.ndarray, order: np.ndarray, other: np.ndarray, places: np.ndarray,
                 length: int) -> np.ndarray:
    """Binary search: for each string of ``length`` bytes at ``places`` of one
    text, the first rank in ``order`` of another text with the same string, or
    -1.  ``words`` and ``other`` are the packed words of the searched text and
    of the one with the strings; ``order`` holds whole strings only."""
    steps = [*range(0, length - 8, 8), length - 8]
    low, high = np.zeros(len(places), np.int64), np.full(len(places), len(order))
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            break
        middle = (low[open_] + high[open_]) // 2
        less = np.zeros(len(open_), bool)
        tied = np.arange(len(open_))
        for step in steps:
            mine, theirs = other[places[open_[tied]] + step], words[order[middle[tied]] + step]
            less[tied[theirs < mine]] = True
            tied = tied[theirs == mine]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
    found = np.full(len(places), -1)
    inside = np.flatnonzero(low < len(order))
    for step in steps:
        inside = inside[other[places[inside] + step] == words[order[low[inside]] + step]]
    found[inside] = low[inside]
    return found
