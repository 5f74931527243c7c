"""Periodic runs against a plain search of all periods, on word sequences made up here."""

from __future__ import annotations

import hashlib
import random

from loglens.llm import periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by comparing all words for every period."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[i : end + period]
            if len(run) >= max(6, 4 * period) and not any(run[r:] == run[:-r] for r in range(1, period)):
                found.add((i, len(run), period))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_text(rng: random.Random) -> str:
    """Patterns over few or many words, some of them repeated themselves, each written a few times."""
    words: list[str] = []
    for _ in range(rng.randint(0, 6)):
        pattern = [str(rng.randrange(rng.choice([1, 2, 3, 60]))) for _ in range(rng.choice([1, 2, 3, 5, 8, 16, 17, 40]))]
        if rng.random() < 0.3:
            pattern = pattern * rng.randint(1, 4) + pattern[:1]
        words += (pattern * 6)[: rng.randint(0, 6 * len(pattern))]
    return rng.choice([" ", "\n", "\t \r"]).join(words)


def test_runs_match_a_search_of_all_periods():
    rng, total = random.Random(3), 0
    for _ in range(400):
        texts = [made_up_text(rng) for _ in range(rng.randint(1, 6))]
        found = periodic_runs.text_runs([t.encode() for t in texts])
        for text, (words, start, length, period) in zip(texts, found, strict=True):
            want = plain_runs(text.split())
            assert list(zip(start.tolist(), length.tolist(), period.tolist())) == want
            assert [w.decode() for w in words] == text.split()
            total += len(want)
    assert total > 1000


def test_report_and_collapsed_text(spark):
    rng = random.Random(5)
    long = " ".join(str(rng.randrange(10**6)) for _ in range(30_000))
    made = [
        (1, "so it goes " + "on and " * 4 + "off", "x"),
        (2, "é " * 6 + "then " + "b " * 6, "x"),
        (3, None, "x"),
        (4, " \n", "x"),
        (5, "a b " * 5, "x"),  # a no-break space is part of a word; five words are too few
        (6, f"{long} {long} {long} {long}", "x"),
        (6, "one two", "x"),
    ]
    docs = spark.createDataFrame(made, "doc_id long, text string, runs string")
    left = sorted((r.doc_id, r.text) for r in periodic_runs.periodic_runs(docs).collect())
    want = [(1, "so it goes on and off"), (2, "é then b"), (3, ""), (4, ""), (5, " ".join(["a b"] * 5)), (6, long), (6, "one two")]
    assert left == sorted(want)
    got = {r.doc_id: r for r in periodic_runs.run_report(docs.where("doc_id < 6 or text <> 'one two'")).collect()}
    assert tuple(got[1])[1:6] == (1, 3, 8, 2, 4000)
    assert tuple(got[2])[1:6] == (2, 0, 6, 1, 6000)  # the first of two equal ones
    assert got[2].runs_sha256 == hashlib.sha256(b"0,6,1\n7,6,1\n").hexdigest()
    assert tuple(got[3])[1:6] == (0, None, None, None, None)
    assert got[3].collapsed_sha256 == got[4].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert tuple(got[6])[1:6] == (1, 0, 120_000, 30_000, 4000)
    assert periodic_runs.run_report(docs.where("false")).count() == 0
