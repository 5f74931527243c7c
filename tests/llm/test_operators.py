"""The corpus operators against plain statements of their rules, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loglens.llm import (
    chunk_dedup,
    embedding_dedup,
    fingerprints,
    line_dedup,
    minhash_dedup,
    mixing,
    packing,
    personal_data,
    quality,
    suffix_arrays,
    suffix_dedup,
    tokens,
)
from loglens.llm.components import connected_components

DOCS = "doc_id long, text string, source string, lines string, _text_id string"


def text_of(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, a shared line, nulls, empty and long texts; clashing columns."""
    rng = random.Random(4)
    base, shared = text_of(rng, 120), text_of(rng, 60)
    texts = [text_of(rng, rng.randint(1, 90)) + "\n Shared LINE \n" for _ in range(12)]
    texts += [base, base, base.replace(base.split()[60], "other", 1), None, "", " \n\t ", "é" * 300]
    texts += [text_of(rng, 20) + shared + text_of(rng, 20) for _ in range(3)] + [text_of(rng, 20_000)]
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_strings_match_counting(docs, rows, empty):
    length = 40
    raw = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i : i + length] for t in raw.values() for i in range(len(t) - length + 1))
    for row in suffix_dedup.remove_repeated_strings(docs, length).collect():
        text = raw[row.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        assert row.n_removed == gone.sum()
        assert bytes(row.kept) == bytes(b for b, g in zip(text, gone) if not g)
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0


@pytest.mark.parametrize("small_alphabet", [0, 1024])
def test_suffix_array_is_sorted(monkeypatch, small_alphabet):
    monkeypatch.setattr(suffix_arrays, "SMALL_ALPHABET", small_alphabet)
    rng = random.Random(1)
    for _ in range(60):
        text = [rng.randint(1, rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 50))] + [0]
        assert suffix_arrays.suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("tiny", [False, True])
def test_shared_lines(monkeypatch, docs, rows, empty, keep_first, tiny):
    """Also with many ranges of hashes whose filters are nearly full."""
    if tiny:
        monkeypatch.setattr(line_dedup, "RANGE_LINES", 4)
        monkeypatch.setattr(line_dedup, "RANGE_BITS", 64)
        monkeypatch.setattr(line_dedup, "MOST_BITS", 256)
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, 10, keep_first).collect()}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if x.strip().lower() != "shared line" or (keep_first and doc_id == 0)]
        assert (got[doc_id].text or "") == "\n".join(kept)
        assert (got[doc_id].n_lines, got[doc_id].n_dropped) == (len(lines), len(lines) - len(kept))
    assert got[0]["_text_id"] == "y"
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_text_with_many_copies_survives_once(spark):
    text = "one line\nanother line\none line\n\nthe end"
    made = [(i, text, len(text)) for i in range(12)] + [(12, "a text of its own\nanother line", 30)]
    docs = spark.createDataFrame(made, "doc_id long, text string, n_chars int")
    kept = {r.doc_id: r for r in corpus_pipeline.drop_shared_lines(spark, docs, "").collect()}
    assert (kept[0].text, kept[0].n_chars) == (text, len(text))
    assert all(not kept[i].text.strip() for i in range(1, 12)) and kept[12].text == "a text of its own"


@pytest.mark.parametrize("part", [256, 2])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, rows, empty, part):
    """Also with buckets dealt out in tiny parts, and a chain of texts that differ by one more word each."""
    monkeypatch.setattr(minhash_dedup, "PART", part)
    monkeypatch.setattr(minhash_dedup, "BLOCK", 4 * part)
    chain = rows[-1][1].split()[:150]
    rows = list(rows)
    for i in range(60):
        chain[(i * 37) % 150] = f"new{i}"
        rows.append((1000 + (i * 17) % 60, " ".join(chain), None, "x", "y"))
    docs = spark.createDataFrame(rows, DOCS)

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, root = {r[0]: shingles(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    for a in sets:
        for b in sets:
            if sets[a] and a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = minhash_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), root[k]) for k in sets}
    assert minhash_dedup.near_duplicates(empty).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (7, 7), (None, 3)], "a long, b long")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {**{i: 0 for i in range(1, 41)}, 51: 50}


def test_mix_meets_targets(spark, empty):
    rng = random.Random(2)
    made = [(i, text_of(rng, 20), rng.choice(["a", "b", "c", "d", None])) for i in range(3000)] + [(None, None, "a")]
    mixed = mixing.mix(spark.createDataFrame(made, "doc_id long, text string, source string")).toPandas()
    assert len(mixed) == 3001 and mixed["copies"].max() <= 2
    by = mixed.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum"})
    assert (by["taken"] - by["target"]).abs().max() <= 20
    assert by["target"].sum() == pytest.approx(1.5 * by["size"].sum())
    assert mixing.mix(empty).count() == 0


def test_targets_share_words_by_weight(spark):
    """Against the one rate at which the capped shares add up, found by halving an interval."""
    sizes = {"b": 900, "a": 40, "Z": 5000, "é": 700, "c": 1, "d": 0, None: 2500}
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weights = {source: (5, 2, 1)[place % 3] for place, source in enumerate(order)}
    low, high, goal = 0.0, 1e6, 1.5 * sum(sizes.values())
    for _ in range(200):
        rate = (low + high) / 2
        given = sum(min(weights[s] * rate, 2 * sizes[s]) for s in sizes)
        low, high = (rate, high) if given < goal else (low, rate)
    got = mixing.targets_by_weight(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    want = {s: pytest.approx(min(weights[s] * rate, 2 * sizes[s])) for s in sizes}
    assert {r.source: r.target for r in got.collect()} == want


def test_edited_texts_mix_neighbours(spark, tmp_path):
    """Against plain slices; the next document is the one with the next smaller id."""
    rng = random.Random(12)
    made = [text_of(rng, 90), "", None, "é𝄞" * 40, text_of(rng, 3), text_of(rng, 200)]
    made += [made[0], made[0]]
    spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    for doc_id, text in enumerate(made):
        text, following = text or "", made[doc_id - 1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert got[doc_id].n_chars == len(text)
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0].fingerprint == got[6].fingerprint == got[7].fingerprint
    assert got[7].near_next == 1 and got[6].near_next < 0.1


def test_rows_without_an_id_keep_their_own_decision(spark):
    rng = random.Random(8)
    made = [(None if i % 2 else 7, text_of(rng, 20), rng.choice(["a", "b", "c", None])) for i in range(400)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    want = {r.source: r.n for r in mixing.mix(docs).groupBy("source").agg(F.sum("copies").alias("n")).collect()}
    got = Counter(r.source for r in mixing.mixed_documents(docs).collect())
    assert got == want and len(want) == 4


def test_pieces_restore_the_tokens(spark, rows, empty):
    from tokenizers import Tokenizer

    marked = ["<|endoftext|>", "one  <|endoftext|>\n two<|endoftext|><|endoftext|>", "<|endoftext| >"]
    rows = rows + [(100 + i, text, None, "x", "y") for i, text in enumerate(marked)]
    docs = spark.createDataFrame(rows, DOCS)

    folder = os.environ["TOKENIZER_DIR"]
    path = tokens.vocabulary_path()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))  # the same vocabulary
    pieces = packing.pack(packing.token_pieces(docs, path)).toPandas()
    for doc_id, text, *_ in rows:
        own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, tokens.END_ID]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= packing.SEQUENCE
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_chunks_remove_later_passages_only(docs, rows, empty):
    got = {r.doc_id: r for r in chunk_dedup.drop_repeated_passages(docs).collect()}
    assert got[13].n_removed == got[13].n_bytes and got[12].n_removed == 0
    assert got[19].n_removed == 0 and got[20].n_removed > 200 and got[21].n_removed > 200
    assert all(got[i].text == (rows[i][1] or "") for i in (0, 15, 16, 17, 22))
    assert chunk_dedup.drop_repeated_passages(empty).count() == 0


def test_shared_passages_go_whole(spark):
    """Passages of 51 words, each in two documents between other text, go from the first byte to the last."""
    rng = random.Random(6)
    made, left = [], {}
    for i in range(200):
        passage = "é".join(text_of(rng, 17) for _ in range(3))
        # The characters beside the passages differ, but have a byte in common.
        for doc_id, last, first in ((i, "é", "é"), (1000 + i, "ĩ", "è")):
            before, after = text_of(rng, rng.randint(5, 40)) + last, first + text_of(rng, rng.randint(5, 40))
            made.append((doc_id, before + passage + after))
            left[doc_id] = before + (passage if doc_id < 1000 else "") + after
    got = chunk_dedup.drop_repeated_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == left


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(16)
    vectors = [centre + 0.2 * rng.standard_normal(16) for _ in range(40)] + [rng.standard_normal(16) for _ in range(40)]
    made = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)] + [(80, vectors[0].tolist(), 0)]
    odd = [(90, None, 0), (91, [0.0] * 16, 0), (92, [float("nan")] * 16, 0), (93, [None] * 16, 1), (94, vectors[0].tolist(), None)]
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(made + odd, "vec_id long, embedding array<double>, label int"))
    got = {r.vec_id: r for r in got.collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in made}
    label = {i: k for i, _, k in made}
    for i in unit:
        assert got[i].n_links == sum(j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.93 for j in unit)
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)


def test_quality_on_held_out_rows(spark, empty):
    rng = random.Random(5)
    made = [(i, text_of(rng, 40) if i % 2 else text_of(rng, 40).upper() + "!!!") for i in range(400)] + [(400, None)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    scored = quality.score_quality(spark.createDataFrame(made, "doc_id long, text string"), labels).toPandas()
    held = scored[scored["held_out"] & (scored["doc_id"] < 400)]
    assert len(scored) == 401 and (held["predicted"] == held["doc_id"] % 2).mean() > 0.95
    assert quality.score_quality(empty, labels).count() == 0


def test_very_many_addresses_in_one_text(spark):
    """Made-up addresses, more than are gathered at once, against a plain regular expression."""
    text = "née: " + " é ".join(f"user{i}@example.org" for i in range(2 * personal_data.GROUP + 1))
    plain = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.start, s.end) for s in found.findings] == plain


def test_personal_data(spark, empty):
    # Names, numbers and accounts are made up for the test.
    made = [
        (1, "é mail a_b@c.de, ip 10.0.0.255 or 10.0.0.256; card 4111 1111 1111 1111, not 4111 1111 1111 1112"),
        (2, "call +1 (555) 010-9999; account GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32"),
        (3, None),
        (4, ""),
        (5, "1" * 30_000 + "a" * 30_000),
    ]
    found = personal_data.find_personal_data(spark.createDataFrame(made, "doc_id long, text string")).collect()
    kinds = {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.findings or []] for r in found}
    assert kinds[1] == [("email", "a_b@c.de"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert kinds[2] == [("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert not kinds[3] and not kinds[4] and not kinds[5]
    assert personal_data.find_personal_data(empty).count() == 0


def test_fingerprints(docs, rows, empty):
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(got) == len(rows) and got[12].fingerprint == got[13].fingerprint and got[13].near_next == 1
    a, b = np.arange(1000, dtype=np.uint64) << np.uint64(30), np.arange(500, 1500, dtype=np.uint64) << np.uint64(30)
    assert np.array_equal(fingerprints.merge(a[:256], b[:256]), np.union1d(a, b)[:256])
    assert np.array_equal(fingerprints.from_text(fingerprints.to_text(a[:256])), a[:256])
    assert fingerprints.compare_with_edits(empty).count() == 0
