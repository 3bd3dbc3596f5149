"""Suffix arrays in NumPy: refinement of groups, common prefixes, and merging of sorted arrays."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix positions in lexicographic order, by Larsson-Sadakane refinement.

    Suffixes are sorted by 7 bytes at first.  Each round doubles the depth: a
    suffix's group and the group of what follows it order the members of
    groups that are still open, and groups of one suffix are left alone.
    """
    n = len(text)
    padded = np.zeros(n + 7, np.uint64)
    padded[:n] = text
    padded[:n] += np.uint64(1)  # so that the end of the text comes before any byte
    word = padded[:n].copy()
    for i in range(1, 7):
        word = (word << np.uint64(9)) | padded[i:n + i]
    order = np.argsort(word)
    key = word[order]
    new = np.concatenate(([True], key[1:] != key[:-1])) if n else np.empty(0, bool)
    at = np.arange(n)
    group = np.zeros(n + 1, np.int64)  # of each position; the end of the text stands lowest
    group[order] = np.maximum.accumulate(np.where(new, at, 0)) + 1
    left, depth = at, 7
    while True:
        ends = np.concatenate((new[1:], [True]))
        left = left[~(new[left] & ends[left])]
        if not len(left):
            return order
        members = order[left]
        key = (group[members] << 32) | group[np.minimum(members + depth, n)]
        place = np.argsort(key)
        members, key = members[place], key[place]
        order[left] = members
        new[left] = np.concatenate(([True], key[1:] != key[:-1]))
        group[members] = np.maximum.accumulate(np.where(new[left], left, 0)) + 1
        depth *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int, lane: int = 256) -> np.ndarray:
    """Bytes, up to ``limit``, that each suffix shares with its predecessor in ``order``, by Kasai's rule.

    The next position's prefix is at most one byte shorter, so a comparison
    continues where the last one ended.  Lanes of consecutive positions are
    walked side by side.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    order = order.astype(np.int32 if n + limit < 2 ** 31 else np.int64)
    before = np.empty(n, order.dtype)
    before[order[1:]] = order[:-1]
    before[order[0]] = n
    padded = np.concatenate((text.astype(np.int16), -1 - np.arange(limit + 1, dtype=np.int16)))  # nothing past the end is equal
    shared = np.zeros(n, np.int64)
    starts = np.arange(0, n, lane)
    length = np.zeros(len(starts), np.int64)
    for step in range(min(lane, n)):
        here = starts[starts + step < n] + step
        length = np.maximum(length[:len(here)] - 1, 0)
        other = before[here]
        length[other == n] = 0
        going = np.flatnonzero((other < n) & (length < limit))
        a, b = here[going] + length[going], other[going] + length[going]
        more = 0
        while len(going):
            same = padded[a] == padded[b]
            length[going[~same]] += more
            going, a, b = going[same], a[same] + 1, b[same] + 1
            more += 1
            full = length[going] + more >= limit
            if full.any():
                length[going[full]] = limit
                going, a, b = going[~full], a[~full], b[~full]
        shared[here] = length
    return shared[order]


def strings_at(text: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The strings of ``size`` bytes at the given positions, comparable by NumPy.

    NumPy ignores zero bytes at the end of a string, so a last byte of 1 is added.
    """
    out = np.ones((len(at), size + 1), np.uint8)
    out[:, :size] = np.lib.stride_tricks.sliding_window_view(text, size)[at] if len(at) else 0
    return out.view(f"S{size + 1}").ravel()


def find_sorted(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Position of each key in a sorted table by binary search, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)
