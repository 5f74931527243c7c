"""Vectorised hashes of words, word shingles and byte ranges, for use inside tasks.

The hash of a byte range is a polynomial in an odd constant modulo 2**64. Prefix sums give the hash
of any range of a text in constant time, and equal ranges have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
# Bytes of text handled at once; one longer text is handled on its own.
SLICE = 1 << 20

_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**n, kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) <= n:
        steps = np.full(max(n, SLICE) + 1, base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RangeHashes:
    """Hashes of any byte ranges of one buffer."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * _power(BASE, len(data))[: len(data)], out=self.sums[1:])
        self.scale = _power(INVERSE, len(data))

    def all_of(self, length: int) -> np.ndarray:
        """Hashes of the ranges of one length at every position."""
        ranges = (self.sums[length:] - self.sums[:-length]) * self.scale[: len(self.sums) - length]
        ranges ^= ranges >> np.uint64(32)
        ranges *= np.uint64(0xBF58476D1CE4E5B9)
        return ranges

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.scale[start])


def slices(texts: Sequence[bytes], size: int = SLICE) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``size`` bytes in all, as (first, end)."""
    first = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, A-Z in lower case, and the text that each belongs to."""
    data = np.frombuffer(b"\n".join(texts).translate(_LOWER) + b"\n", np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(space) and not space[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[::2], edge[1::2]
    begins = np.cumsum([0, *[len(t) + 1 for t in texts[:-1]]])
    owner = np.searchsorted(begins, start, side="right") - 1
    return RangeHashes(data)(start, end), owner


def shingle_sets(texts: Sequence[str | None], n_words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``n_words`` words.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    raw = [t.encode("utf-8", "replace") if t else b"" for t in texts]
    weights = _power(BASE, n_words)
    for first, end in slices(raw):
        words, owner = word_hashes(raw[first:end])
        counts = np.bincount(owner, minlength=end - first)
        begins = np.cumsum(counts) - counts
        runs = np.zeros(max(0, len(words) - n_words + 1), np.uint64)
        for k in range(n_words):
            runs += words[k : k + len(runs)] * weights[k]
        runs = mix(runs)
        for count, begin in zip(counts.tolist(), begins.tolist()):
            if count >= n_words:
                yield np.unique(runs[begin : begin + count - n_words + 1])
            elif count:
                short = (words[begin : begin + count] * weights[:count]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(count)], np.uint64))
            else:
                yield np.empty(0, np.uint64)
