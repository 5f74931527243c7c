"""Best-fit packing with local search: pieces, placement and padding, on texts and lengths made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import best_fit, packing, tokens

LENGTHS = {
    "middling": lambda rng: rng.randint(200, 1000),
    "a third": lambda rng: rng.randint(650, 720),
    "small": lambda rng: min(2048, 1 + int(rng.expovariate(1 / 400))),
    "too big to pair": lambda rng: rng.randint(1100, 2048),
}


@pytest.mark.parametrize("kind", LENGTHS)
def test_search_keeps_pieces_and_needs_no_more_bins(kind):
    rng = random.Random(1)
    for count in (0, 1, 40, 1500):
        lengths = [LENGTHS[kind](rng) for _ in range(count)]
        bins = best_fit.fill_bins(lengths, 2048)
        assert sorted(p for b in bins for p in b) == list(range(count))
        assert all(sum(lengths[p] for p in b) <= 2048 for b in bins)
        assert len(bins) <= len(best_fit.best_fit(lengths, 2048))
    if kind == "a third":  # best fit alone leaves an eighth more than the least possible
        assert len(bins) < 0.96 * len(best_fit.best_fit(lengths, 2048))


def test_trades_empty_a_bin():
    """Best fit needs 3 bins for these lengths; swaps show that 2 are enough."""
    lengths = [5, 4, 4, 3, 2, 2]
    assert [sum(lengths[p] for p in b) for b in best_fit.fill_bins(lengths, 10)] == [10, 10]


@pytest.fixture(scope="module")
def placed(spark):
    rng = random.Random(2)
    word = ["anvil", "birch", "cloud", "delta", "ember", "fjord"]
    texts = [" ".join(rng.choices(word, k=rng.randint(1, 900))) for _ in range(300)]
    texts += [None, "", " ".join(rng.choices(word, k=9000)), "same", "same", "a" + " " * 600_000 + "b<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return texts, best_fit.whole_pieces(docs, tokens.vocabulary_path())


@pytest.mark.parametrize("block", [20_000, 40])
def test_every_token_has_one_place(monkeypatch, placed, block):
    texts, pieces = placed
    monkeypatch.setattr(best_fit, "BLOCK", block)
    got = best_fit.pack_whole(pieces).toPandas()
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path().replace(".tiktoken", ".json"))
    for doc_id, own in got.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, tokens.END_ID]
        assert own["piece"].tolist() == list(range(len(own)))
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert (own["length"].iloc[1:] == best_fit.SEQUENCE).all()
    assert got["doc_id"].nunique() == len(texts)
    sequences = got.sort_values("offset").groupby("sequence_id")
    for _, sequence in sequences:
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= best_fit.SEQUENCE
    least = -(-got["length"].sum() // best_fit.SEQUENCE)  # tiny blocks leave a little room more often
    assert len(sequences) <= (least + 1 if block > 40 else 1.03 * least)


def test_other_columns_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(7, 5, "x")] * 3, "length long, doc_id long, _block_name string")
    got = best_fit.pack_whole(rows, 15).collect()
    assert sorted((r.sequence_id == got[0].sequence_id, r._block_name) for r in got)[1:] == [(True, "x")] * 2
    assert best_fit.pack_whole(rows.where("false")).count() == 0


def test_long_white_space_has_ids_in_both_packings(spark):
    texts = ["x" + " " * 2_000_000 + "y", "x" + "\n" * 2_000_000 + "y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.token_pieces(docs, tokens.vocabulary_path())
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path().replace(".tiktoken", ".json"))
    for row in pieces.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("p")).collect():
        ids = np.frombuffer(b"".join(p.ids for p in row.p), "<u4")
        assert np.array_equal(ids[:-1], tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids)
