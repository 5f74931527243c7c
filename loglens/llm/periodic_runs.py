"""Find stretches of words that repeat one pattern at least four times, and collapse them.

Runs are found scale by scale. At scale t, a synchronising set holds the positions whose t words, or those
t words further on, have the least hash of all t + 1 stretches from there on. Membership depends on the 2t
words at a position alone, so in a run of period p, t <= p < 2t, a chosen position comes back p words later.
Chosen positions with equal contexts thus propose periods, and comparing words gives the run's true ends.
Stretches with a period of t / 4 or less are left out of the choice, or they would fill it; their runs are
known from smaller scales, and those of the smallest periods from comparing every word with the next few.

Words stay within one text, and a task works on many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.hashing import SLICE, mix, slices

# A run repeats its period this often at least, and has so many words at least.
LEAST_TURNS = 4
LEAST_WORDS = 6
# Periods up to this one are found by comparing all words; it is a power of two less one.
SMALL = 3
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]  # start, end, period


def small_runs(words: np.ndarray) -> Runs:
    """All runs of a period up to SMALL, also those that have a smaller period too."""
    found = []
    for period in range(1, min(SMALL, len(words) - 1) + 1):
        differ = np.flatnonzero(words[period:] != words[:-period])
        edges = np.concatenate([[-1], differ, [len(words) - period]])
        start, length = edges[:-1] + 1, np.diff(edges) - 1 + period
        long = length >= LEAST_TURNS * period
        found.append((start[long], (start + length)[long], np.full(long.sum(), period)))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def covered(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places the ranges cover."""
    change = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return change.cumsum()[:size] > 0


def least_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def synchronising(names: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions of the synchronising set; ``names`` are hashes of the ``scale`` words at each position."""
    names = np.where(periodic, np.iinfo(np.uint64).max, names)
    least = least_of_next(names, scale + 1)
    ends = np.minimum(names[: len(least)], names[scale:])
    return np.flatnonzero((least == ends) & (least != np.iinfo(np.uint64).max))


def equal_words(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many words in a row equal those ``period`` further, from ``at`` on in the direction ``step``."""
    count, active, width = np.zeros(len(at), np.int64), np.arange(len(at)), 8
    while len(active):
        places = (at[active] + step * count[active])[:, None] + step * np.arange(width)
        others = places + period[active][:, None]
        inside = (places >= 0) & (others < len(words))
        same = inside & (words[np.where(inside, places, 0)] == words[np.where(inside, others, 0)])
        run = np.where(same.all(axis=1), width, same.argmin(axis=1))
        count[active] += run
        active = active[run == width]
        width = min(2 * width, 1 << 16, max(8, SLICE // max(1, len(active))))
    return count


def scale_runs(words: np.ndarray, names: np.ndarray, contexts: np.ndarray, scale: int, known: Runs) -> Runs:
    """Runs of a period from ``scale`` to twice that; ``known`` are those of all smaller periods."""
    start, end, period = known
    low = (period * LEAST_TURNS <= scale) & (end - start >= scale) & (end <= len(words))
    chosen = synchronising(names, scale, covered(start[low], end[low] - scale + 1, len(names)))
    chosen = chosen[np.argsort(contexts[chosen], kind="stable")]
    again = contexts[chosen[1:]] == contexts[chosen[:-1]]
    at, period = chosen[:-1][again], np.diff(chosen)[again]
    fits = (period >= scale) & (period < 2 * scale)
    at, period = at[fits], period[fits]
    # Positions of one run propose it again and again: go on from the first of those that overlap.
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    first = np.ones(len(at), bool)
    first[1:] = (np.diff(period) != 0) | (np.diff(at) > 2 * scale)
    at, period = at[first], period[first]
    start = at - equal_words(words, at - 1, period, -1)
    end = at + equal_words(words, at, period, 1) + period
    long = end - start >= LEAST_TURNS * period
    return start[long], end[long], period[long]


def find_runs(words: np.ndarray, longest: np.ndarray) -> Runs:
    """Start, end and smallest period of every run of LEAST_TURNS periods, by start and period.

    ``longest[k]`` is how many of the words lie in texts of 2**k words or more; these texts come first.
    Words that part two texts are unlike all others.
    """
    found = small_runs(words)
    names, scale = mix(words.astype(np.uint64) * _FIRST + _SECOND), 1
    while True:
        level = scale.bit_length() + 1  # a run of this scale has 4 * scale words or more
        size = longest[level] if level < len(longest) else 0
        if size < LEAST_TURNS * scale:
            break
        words, names = words[:size], names[: size - scale + 1]
        contexts = mix(names[:-scale] * _FIRST + names[scale:] * _SECOND)
        if scale > SMALL:
            more = scale_runs(words, names, contexts, scale, found)
            found = tuple(np.concatenate(c) for c in zip(found, more))
        names, scale = contexts, 2 * scale
    start, end, period = found
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    own = np.ones(len(start), bool)  # a run found with two periods has the smaller one
    own[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    start, end, period = start[own], end[own], period[own]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def text_runs(texts: Sequence[bytes]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """For each text its words, and the start, length and period of its runs."""
    split = [text.split() for text in texts]
    order = sorted(range(len(texts)), key=lambda i: len(split[i]), reverse=True)
    counts = np.array([len(split[i]) for i in order])
    every = np.empty(int(counts.sum()), object)
    every[:] = [word for i in order for word in split[i]]
    begins = np.cumsum(counts + 1) - counts - 1  # one word parts each text from the next
    words = -1 - np.arange(len(every) + len(texts), dtype=np.int64)
    inside = np.ones(len(words), bool)
    inside[begins + counts] = False
    words[inside] = pd.factorize(every)[0]
    levels = range(int(counts[0]).bit_length() + 1) if len(counts) else []
    longest = np.array([int((counts[counts >= 1 << k] + 1).sum()) for k in levels])
    start, end, period = find_runs(words, longest)
    long = end - start >= LEAST_WORDS
    start, end, period = start[long], end[long], period[long]
    place = np.argsort(order)
    for i, words_of in enumerate(split):
        begin = begins[place[i]]
        a, b = np.searchsorted(start, [begin, begin + len(words_of) + 1])
        yield words_of, start[a:b] - begin, (end - start)[a:b], period[a:b]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every text with its runs, and the text with each run cut down to its first period.

    Returns doc_id, runs (an array of start, length and period in words, by start and period) and text:
    the words that are left, joined by single spaces. Null texts, and texts without words, have no runs
    and give an empty text. Repeated rows each give their row; an empty table gives an empty result.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column("text")]
            for first, last in slices(texts):
                counts, runs, left = [], [], []
                for words, start, length, period in text_runs(texts[first:last]):
                    counts.append(len(start))
                    runs.append((start, length, period))
                    if len(start):
                        gone = covered(start + period, start + length, len(words))
                        words = [words[i] for i in np.flatnonzero(~gone)]
                    left.append(b" ".join(words))
                parts = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*runs)]
                parts = pa.StructArray.from_arrays(parts, names=["start", "length", "period"])
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.ListArray.from_arrays(ends, parts),
                        pa.array(left, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "runs", "text"],
                )

    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(build, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one that repeats its period most often, and digests.

    Of runs with equal length / period the first one counts, then the one of the smaller period. Documents
    without runs have nulls there. runs_sha256 covers a line ``start,length,period`` for each run, and
    collapsed_sha256 the collapsed text.
    """
    found = periodic_runs(docs)
    one = F.transform(
        "runs",
        lambda r: F.struct(
            (r["length"].cast("double") / r["period"]).alias("times"),
            (-r["start"]).alias("start"),
            (-r["period"]).alias("period"),
            r["length"].alias("length"),
        ),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("*", F.array_max(one).alias("top"), F.array_join(lines, "").alias("lines"))
    length, period = F.col("top.length"), -F.col("top.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
