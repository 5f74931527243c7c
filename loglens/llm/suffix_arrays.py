"""Suffix arrays by induced sorting, and permuted common prefixes.

A suffix is of type S if it is smaller than the one after it, else of type L. The leftmost suffixes of
the S runs are sorted first: their substrings by an induced sort, and, where some are equal, the string
of their names by recursion. All other suffixes follow from them by one scan in each direction.
"""

from __future__ import annotations

import numpy as np

from loglens.llm.hashing import RangeHashes

# Alphabets up to this size are sorted bucket by bucket with vector operations.
SMALL_ALPHABET = 1024


def _types(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each suffix is of type S, and the starts of the S runs. The last suffix is S."""
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int64)))
    known = np.flatnonzero(step)
    after = np.searchsorted(known, np.arange(n - 1))
    rising = np.append(step, 1)[np.append(known, n - 1)[after]] > 0
    small = np.append(rising, True)
    return small, np.flatnonzero(small[1:] & ~small[:-1]) + 1


def _induce_by_bucket(text: np.ndarray, small: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Order all suffixes from sorted starts; each bucket is handled in a few vector operations."""
    n, ends = len(text), np.cumsum(sizes)
    order = np.full(n, -1, np.int64)

    def put(found: np.ndarray, at: np.ndarray, way: int) -> None:
        """Append suffixes to their buckets in order (way 1: from the front, -1: from the back)."""
        letters = text[found].astype(np.int16)
        by = np.argsort(letters, kind="stable")
        letters, counts = letters[by], np.bincount(letters, minlength=len(sizes))
        rank = np.arange(len(by)) - (np.cumsum(counts) - counts)[letters]
        order[at[letters] + way * rank] = found[by]
        at += way * counts

    tails = ends - 1
    put(starts[::-1], tails, -1)
    heads = ends - sizes
    for letter in np.flatnonzero(sizes):
        done = ends[letter] - sizes[letter]
        while done < heads[letter]:
            wave = order[done : heads[letter]] - 1
            done = heads[letter]
            wave = wave[wave >= 0]
            put(wave[~small[wave]], heads, 1)
        wave = order[tails[letter] + 1 : ends[letter]] - 1
        wave = wave[wave >= 0]
        put(wave[~small[wave]], heads, 1)
    tails = ends - 1
    for letter in np.flatnonzero(sizes)[::-1]:
        done = ends[letter] - 1
        while done > tails[letter]:
            wave = order[tails[letter] + 1 : done + 1][::-1] - 1
            done = tails[letter]
            wave = wave[wave >= 0]
            put(wave[small[wave]], tails, -1)
        wave = order[ends[letter] - sizes[letter] : heads[letter]][::-1] - 1
        wave = wave[wave >= 0]
        put(wave[small[wave]], tails, -1)
    return order


def _induce_by_suffix(text: np.ndarray, small: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The same for large alphabets, whose buckets are too small for vector operations."""
    n, ends = len(text), np.cumsum(sizes)
    order, letters, is_small = [-1] * n, text.tolist(), small.tolist()
    tails = (ends - 1).tolist()
    for i in reversed(starts.tolist()):
        order[tails[letters[i]]] = i
        tails[letters[i]] -= 1
    heads = (ends - sizes).tolist()
    for at in range(n):
        i = order[at] - 1
        if i >= 0 and not is_small[i]:
            order[heads[letters[i]]] = i
            heads[letters[i]] += 1
    tails = (ends - 1).tolist()
    for at in range(n - 1, -1, -1):
        i = order[at] - 1
        if i >= 0 and is_small[i]:
            order[tails[letters[i]]] = i
            tails[letters[i]] -= 1
    return np.array(order, np.int64)


def _names(text: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ranks of the substrings from each start to the next, in text order; equal ones share a rank."""
    n = len(text)
    place = np.full(n, -1)
    place[starts] = np.arange(len(starts))
    ranked = place[order]
    ranked = ranked[ranked >= 0]
    end = np.minimum(np.append(starts[1:], n - 1) + 1, n)
    halves = [RangeHashes((text >> shift & 0xFF).astype(np.uint8))(starts, end) for shift in (0, 8, 16, 24)]
    keys = np.stack([*halves, (end - starts).astype(np.uint64)], axis=1)[ranked]
    names = np.empty(len(starts), np.int64)
    names[ranked] = np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))])
    return names


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order.

    ``text`` holds small non-negative integers; its last one must be 0 and occur nowhere else.
    """
    if len(text) < 2:
        return np.arange(len(text))
    sizes = np.bincount(text)
    induce = _induce_by_bucket if len(sizes) <= SMALL_ALPHABET else _induce_by_suffix
    small, starts = _types(text)
    names = _names(text, induce(text, small, starts, sizes), starts)
    ranks = np.argsort(names) if names.max() + 1 == len(names) else suffix_array(names)
    return induce(text, small, starts[ranks], sizes)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each position, whether its suffix shares ``length`` bytes with the one sorted before it."""
    hashes = RangeHashes(text)
    a, b = order[1:], order[:-1]
    inside = np.maximum(a, b) + length <= len(text)
    a, b = a[inside], b[inside]
    shared = np.zeros(len(text), bool)
    shared[a[hashes(a, a + length) == hashes(b, b + length)]] = True
    return shared


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the starts of its strings of ``length`` bytes that start elsewhere in the texts too."""
    sizes = np.array([len(t) for t in texts])
    joined = np.frombuffer(b"\xff".join(texts), np.uint8)  # a byte that UTF-8 never uses
    order = suffix_array(np.append(joined.astype(np.int32) + 1, 0))[1:]
    shared = permuted_common_prefixes(joined, order, length)[order]
    repeated = np.zeros(len(joined), bool)
    repeated[order[1:][shared[1:]]] = True
    repeated[order[:-1][shared[1:]]] = True
    out, begin = [], 0
    for size in sizes.tolist():
        out.append(np.flatnonzero(repeated[begin : begin + max(0, size - length + 1)]))
        begin += size + 1
    return out
