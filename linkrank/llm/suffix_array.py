"""Suffix arrays of byte shards by induced sorting, in whole-array steps.

Suffixes are classified as smaller or larger than their right neighbour.  The
leftmost smaller ones cut the text into substrings; these are sorted and
named, the string of names is sorted recursively, and all other suffixes are
induced from that order.  Induction goes through the buckets of the alphabet,
and places everything that one stretch of a bucket induces at once.
"""

from __future__ import annotations

import numpy as np

#: Above this alphabet size a bucket holds too few suffixes for whole-array steps.
SMALL_ALPHABET = 2_048


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a non-negative integer string, ascending."""
    n = len(s)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    top = int(s.max()) + 1
    if top > SMALL_ALPHABET:
        return _by_doubling(s)
    s = s.astype(np.int32)
    differs = np.append(s[1:] != s[:-1], True)
    ahead = np.minimum.accumulate(np.where(differs, np.arange(n, dtype=np.int32), n)[::-1])[::-1]
    after = np.append(s, -1)[ahead + 1]
    smaller = s < after  # than the suffix to the right
    first = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    bounds = np.concatenate([[0], np.cumsum(np.bincount(s, minlength=top))]).astype(np.int64)
    if len(first) > 1:
        rough = _induce(s, smaller, bounds, first)
        is_first = np.zeros(n, bool)
        is_first[first] = True
        by_substring = rough[is_first[rough]]
        names, n_names = _named(s, first, by_substring)
        first = by_substring if n_names == len(first) else first[suffix_array(names)]
    return _induce(s, smaller, bounds, first)


def _named(s: np.ndarray, first: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, int]:
    """Number the substrings between neighbouring ``first`` positions; equal ones share a number."""
    n = len(s)
    ends = np.empty(n, np.int32)
    ends[first] = np.append(first[1:], n)  # the last one reaches the end and equals no other
    size = ends[ordered] - ordered
    a, b = ordered[:-1], ordered[1:]
    same = (size[:-1] == size[1:]) & (a + size[:-1] < n) & (b + size[1:] < n)
    at, k = np.flatnonzero(same), 0
    while len(at):
        equal = s[a[at] + k] == s[b[at] + k]
        same[at[~equal]] = False
        k += 1
        at = at[equal & (size[at] >= k)]
    names = np.empty(n, np.int32)
    names[ordered] = np.concatenate([[0], np.cumsum(~same)])
    return names[first], int((~same).sum()) + 1


def _induce(s: np.ndarray, smaller: np.ndarray, bounds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Order all suffixes from the order of the leftmost smaller ones."""
    n, top = len(s), len(bounds) - 1
    out = np.full(n, -1, np.int32)
    head, tail = bounds[:-1].copy(), bounds[1:].copy()
    seeds = first[np.argsort(s[first], kind="stable")]
    cuts = np.searchsorted(s[seeds], np.arange(top + 1))

    def place(found: np.ndarray, free: np.ndarray, way: int) -> None:
        if len(found):
            codes = s[found]
            order = np.argsort(codes.astype(np.int16), kind="stable")
            counts = np.bincount(codes, minlength=top)
            rank = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
            codes = codes[order]
            out[free[codes] + way * rank - (way < 0)] = found[order]
            free += way * counts

    def left_of(part: np.ndarray, kind: bool) -> np.ndarray:
        before = part[part > 0] - 1
        return before[smaller[before] == kind]

    place(np.array([n - 1], np.int32), head, 1)
    for c in range(top):
        at = bounds[c]
        while at < head[c]:
            part, at = out[at:head[c]].copy(), head[c]
            place(left_of(part, False), head, 1)
        place(left_of(seeds[cuts[c]:cuts[c + 1]], False), head, 1)
    for c in range(top - 1, -1, -1):
        at = bounds[c + 1]
        while at > tail[c]:
            part, at = out[tail[c]:at][::-1].copy(), tail[c]
            place(left_of(part, True), tail, -1)
        place(left_of(out[bounds[c]:head[c]][::-1], True), tail, -1)
    return out


def _by_doubling(s: np.ndarray) -> np.ndarray:
    """Order suffixes of a string of names by their first 1, 2, 4, ... names."""
    n, k = len(s), 1
    rank = np.unique(s, return_inverse=True)[1].astype(np.int64)
    while True:
        nearby = np.zeros(n, np.int64)
        nearby[:max(0, n - k)] = rank[k:] + 1
        key = rank * (n + 1) + nearby
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if rank[order[-1]] == n - 1 or k >= n:
            return order.astype(np.int32)
        k *= 2


def common_prefixes(s: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For every text position, the common prefix with the suffix ranked just before it.

    In text order the length drops by one from position to position, except
    where the two suffixes are preceded by different symbols; only there is it
    counted.
    """
    n = len(s)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    here = np.arange(n)
    counted = (before <= 0) | (here == 0)
    inner = np.flatnonzero(~counted)
    counted[inner] = s[inner - 1] != s[before[inner] - 1]
    length = np.zeros(n, np.int64)
    at = np.flatnonzero(counted & (before >= 0))
    padded = np.concatenate([s.astype(np.uint8), np.zeros(8, np.uint8)])
    words = np.ndarray((n + 1,), "<u8", padded.tobytes(), 0, (1,))
    live = at
    while len(live):
        x, y = live + length[live], before[live] + length[live]
        room = n - np.maximum(x, y)
        differ = words[np.minimum(x, n)] ^ words[np.minimum(y, n)]
        low = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.frexp(low.astype(np.float64))[1].astype(np.int64) - 1 >> 3)
        same = np.minimum(same, room)
        length[live] += same
        live = live[same == 8]
    last = np.maximum.accumulate(np.where(counted, here, 0))
    return np.maximum(length[last] - (here - last), 0)
