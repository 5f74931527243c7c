"""Find near-duplicate documents by MinHash signatures and exact confirmation.

1. Each text becomes a set of word shingles. Texts with the same set are one class from here on.
2. A class's signature holds the minima of many universal hash functions. Classes that agree on a
   whole band of the signature meet in a bucket; their signatures give the candidate links. A bucket
   is dealt out in parts of bounded size, in another way for every band, and its most connected
   member goes to every part, so that large groups stay linked without comparing all their pairs.
3. Candidate links are confirmed on the full sets: first one for each class, to its most connected
   partner, then all others between classes that are still apart. Connected components come from
   large-star and small-star steps.
4. Buckets whose members are not all in one component by then are compared in full, block by block,
   for links between components, which are confirmed where they are found. So no link that would
   join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from loglens.llm.common import join_dealt, read_table, settle
from loglens.llm.components import connected_components
from loglens.llm.hashing import mix, shingle_sets

SHINGLE_WORDS = 5
PERCENT = 80
# 32 bands of 4 minima miss a pair of similarity 0.8 with a probability of 5e-8.
BANDS, ROWS = 32, 4
# Candidates agree on this share of the signature at least: 0.8 less four standard errors.
LEAST_AGREEMENT = 0.66
PART = 256
# Documents of one side of a block, where large groups are compared block by block.
BLOCK = 512
# Parts up to this size give all their candidate links at once.
SMALL_PART = 8

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minima of the hash functions over a non-empty set of shingle hashes."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for first in range(0, len(shingles), 4096):
        part = shingles[first : first + 4096, None] * _FACTORS + _SHIFTS
        np.minimum(low, (part >> np.uint64(20)).min(axis=0), out=low)
    return low


def _sets(docs: DataFrame, n_words: int) -> DataFrame:
    """Per document: size and digest of its set, and its signature: 16 bits of every minimum."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"n_shingles": [], "set_id": [], "signature": []}
            for shingles in shingle_sets(batch.column("text").to_pylist(), n_words):
                out["n_shingles"].append(len(shingles))
                if not len(shingles):
                    out["set_id"].append(None)
                    out["signature"].append(None)
                    continue
                spread = mix(shingles + np.uint64(1)) * (shingles | np.uint64(1))
                digest = np.array([shingles.sum(dtype=np.uint64), spread.sum(dtype=np.uint64)])
                out["set_id"].append(digest.tobytes())
                out["signature"].append(mix(signature(shingles)).astype(np.uint16).tobytes())
            types = (pa.int64(), pa.binary(), pa.binary())
            columns = [pa.array(v, t) for v, t in zip(out.values(), types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", *out])

    schema = "doc_id long, n_shingles long, set_id binary, signature binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(build, schema)


def _part_links(ids: np.ndarray, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidate links within one part of a bucket: all of a small one, a few per member of a large."""
    agree = np.stack([(signatures == row).mean(axis=1) for row in signatures])
    np.fill_diagonal(agree, 0)
    near = agree >= LEAST_AGREEMENT
    if len(ids) <= SMALL_PART:
        a, b = np.nonzero(np.triu(near))
        return ids[a], ids[b]
    hub = near.sum(axis=1).argmax()
    best = np.argsort(-agree, axis=1, kind="stable")[:, :2]
    a = np.repeat(np.arange(len(ids)), 3)
    b = np.concatenate([best, np.full((len(ids), 1), hub)], axis=1).ravel()
    keep = near[a, b]
    return ids[a[keep]], ids[b[keep]]


def _buckets(classes: DataFrame) -> DataFrame:
    """(bucket, doc_id, band, members) for every bucket in which classes meet."""
    # A band is 2 * ROWS bytes of the signature.
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    minima = F.substring("signature", F.col("band") * (2 * ROWS) + 1, F.lit(2 * ROWS))
    placed = classes.select("doc_id", "signature", band)
    placed = placed.select("doc_id", "band", F.xxhash64("band", minima).alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return settle(join_dealt(placed, shared, ["bucket"], "doc_id"))


def _by_group(rows: DataFrame, keys: list[str], find, schema: str) -> DataFrame:
    """Apply ``find(rows, cuts)`` to whole groups of the keys, many at a time; ``cuts`` are their bounds."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            held = rest[keys].to_numpy()
            cut = np.flatnonzero((held[1:] != held[:-1]).any(axis=1)) + 1
            if len(cut):
                yield from find(rest.iloc[: cut[-1]], np.concatenate([[0], cut]))
                rest = rest.iloc[cut[-1] :]
        if rest is not None and len(rest):
            yield from find(rest, np.array([0, len(rest)]))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(link, schema)


def _candidates(classes: DataFrame, placed: DataFrame) -> DataFrame:
    """Links (a, b) between classes whose signatures agree well, from all buckets."""
    # The member that meets most others over all bands stands for its bucket in every part.
    met = placed.groupBy("doc_id").agg(F.sum("members").alias("met"))
    joined = placed.join(met, "doc_id").join(classes.select("doc_id", "signature"), "doc_id")
    n_parts = F.ceil(F.col("members") / PART).cast("int")
    part = F.pmod(F.xxhash64("doc_id", "band"), n_parts).cast("int")
    large = joined.where(F.col("members") > PART)
    hubs = large.groupBy("bucket", "members").agg(
        F.max_by(F.struct("doc_id", "signature"), F.struct("met", -F.col("doc_id"))).alias("hub")
    )
    hubs = hubs.select(
        "bucket", F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("part"), "hub.doc_id", "hub.signature"
    )
    members = joined.select("bucket", part.alias("part"), "doc_id", "signature").union(hubs)
    return _by_group(members, ["bucket", "part"], _linked, "a long, b long").where("a <> b").distinct()


def _linked(rows: pd.DataFrame, cuts: np.ndarray) -> Iterator[pd.DataFrame]:
    ids = rows["doc_id"].to_numpy()
    signatures = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(len(rows), -1)
    found = [_part_links(ids[i:j], signatures[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]
    a, b = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    yield pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)}).drop_duplicates()


def _links_between(
    classes: DataFrame, texts: DataFrame, placed: DataFrame, roots: DataFrame, n_words: int, percent: int
) -> DataFrame:
    """Links (a, b) that hold between classes of different components, from all large buckets.

    Buckets with the same most connected member share most others too, so they are compared as one
    group. A group is dealt out in parts, and every two parts meet in one block with their texts. A
    block returns one link at most for any two components.
    """

    def find(rows: pd.DataFrame, cuts: np.ndarray) -> Iterator[pd.DataFrame]:
        for first, end in zip(cuts[:-1], cuts[1:]):
            yield pd.DataFrame(_linked_between(rows.iloc[first:end], n_words, percent), columns=["a", "b"])

    root = roots.select(F.col("node").alias("doc_id"), "root")
    large = placed.where(F.col("members") > SMALL_PART).join(root, "doc_id", "left")
    large = settle(large.select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("root")))
    met = large.groupBy("doc_id").agg(F.count("*").alias("met"))
    leader = F.max_by("doc_id", F.struct("met", -F.col("doc_id"))).alias("leader")
    apart = large.join(met, "doc_id").groupBy("bucket").agg(leader, F.min("root").alias("least"), F.max("root").alias("most"))
    apart = apart.where("least <> most").select("bucket", "leader")
    groups = settle(join_dealt(large, apart, ["bucket"], "doc_id").select("leader", "doc_id", "root").distinct())
    sizes = groups.groupBy("leader").agg(F.count("*").alias("members"))
    n_parts = F.ceil(F.col("members") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), n_parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), n_parts - 1))
    blocks = join_dealt(groups, sizes, ["leader"], "doc_id").select(
        "leader", "doc_id", "root", part.alias("part"), other.alias("other")
    )
    low, high = F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    blocks = blocks.select("leader", low, high, "part", "doc_id", "root")
    blocks = blocks.join(classes, "doc_id").join(texts, "doc_id")
    return _by_group(blocks, ["leader", "low", "high"], find, "a long, b long")


def _linked_between(block: pd.DataFrame, n_words: int, percent: int) -> list[tuple[int, int]]:
    low, high = int(block["low"].iloc[0]), int(block["high"].iloc[0])
    part, ids, sizes = (block[name].to_numpy() for name in ("part", "doc_id", "n_shingles"))
    left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
    if not len(left) or not len(right):
        return []
    signatures = np.frombuffer(b"".join(block["signature"]), np.uint16).reshape(len(block), -1)
    sets = list(shingle_sets(list(block["text"]), n_words))
    roots, links = block["root"].to_numpy().copy(), []
    for one in left:
        # Sets of too different sizes cannot overlap enough.
        fits = 100 * np.minimum(sizes[right], sizes[one]) >= percent * np.maximum(sizes[right], sizes[one])
        at = right[fits & (roots[right] != roots[one]) & ((ids[right] < ids[one]) | (low != high))]
        at = at[(signatures[at] == signatures[one]).mean(axis=1) >= LEAST_AGREEMENT]
        if not len(at):
            continue
        every, lengths = np.concatenate([sets[i] for i in at]), sizes[at]
        place = np.minimum(np.searchsorted(sets[one], every), sizes[one] - 1)
        both = np.add.reduceat(sets[one][place] == every, np.cumsum(lengths) - lengths, dtype=np.int64)
        for i in at[100 * both >= percent * (sizes[one] + lengths - both)]:
            if roots[i] != roots[one]:
                links.append((ids[one], ids[i]))
                roots[roots == roots[i]] = roots[one]
    return links


def _similar(n_words: int, percent: int):
    def confirm(left: pd.Series, right: pd.Series) -> pd.Series:
        pairs = zip(shingle_sets(list(left), n_words), shingle_sets(list(right), n_words))
        sizes = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in pairs]
        return pd.Series([100 * both >= percent * (total - both) for both, total in sizes])

    return F.pandas_udf(confirm, BooleanType())


def _step(start: str, rank: Column, end: str) -> Column:
    return F.struct(F.col(start).alias("from"), rank.alias("rank"), F.col(end).alias("to"))


def _hold(links: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The links whose ends are similar enough on their full sets."""
    one, two = (texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    similar = _similar(n_words, percent)("text_a", "text_b")
    return settle(links.join(one, "a").join(two, "b").where(similar).select("a", "b"))


def _confirmed(docs: DataFrame, candidates: DataFrame, n_words: int, percent: int) -> DataFrame:
    """(node, root) of the classes, from candidate links that hold on the full sets."""
    open_links = settle(candidates)
    ends = open_links.select(F.explode(F.array("a", "b")).alias("doc_id"))
    degree = settle(ends.groupBy("doc_id").agg(F.count("*").alias("degree")))
    texts = settle(docs.join(degree, "doc_id").select("doc_id", "text"))
    left = degree.select(F.col("doc_id").alias("a"), F.col("degree").alias("da"))
    right = degree.select(F.col("doc_id").alias("b"), F.col("degree").alias("db"))
    ranked = open_links.join(left, "a").join(right, "b")
    rank_a, rank_b = (F.struct(F.col(f"d{end}").alias("degree"), (-F.col(end)).alias("id")) for end in "ab")
    up = F.when(rank_a < rank_b, _step("a", rank_b, "b")).otherwise(_step("b", rank_a, "a"))
    first = ranked.select(up.alias("up")).groupBy("up.from").agg(F.max_by("up.to", "up.rank").alias("to"))
    first = settle(first.select(F.greatest("from", "to").alias("a"), F.least("from", "to").alias("b")))

    links = _hold(first, texts, n_words, percent)
    roots, rest = connected_components(links), open_links.join(first, ["a", "b"], "left_anti")
    for end in "ab":
        root = roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        rest = rest.join(root, end, "left").withColumn(f"root_{end}", F.coalesce(f"root_{end}", end))
    more = _hold(rest.where("root_a <> root_b").select("a", "b"), texts, n_words, percent)
    return roots if more.isEmpty() else connected_components(links.union(more))


def near_duplicates(docs: DataFrame, n_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Components of documents whose shingle sets overlap by ``percent`` of their union at least.

    ``docs`` needs a unique doc_id and text. Returns doc_id, n_shingles, component_id (the smallest
    doc_id reachable over such links) and kept (doc_id = component_id). Documents with fewer words
    than a shingle have their whole word sequence as one shingle. Null texts and texts without
    words have no shingles and are linked with nothing. Rows without a doc_id are kept, unlinked. An
    empty table gives an empty result.
    """
    sets = settle(_sets(docs, n_words))
    full = sets.where("set_id is not null and doc_id is not null")
    same = F.min_by(F.struct("signature", "n_shingles"), "doc_id").alias("own")
    classes = settle(full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), same))
    marked, texts = classes.select("doc_id", "own.*"), docs.select("doc_id", "text")
    placed = _buckets(marked)
    roots = _confirmed(texts, _candidates(marked, placed), n_words, percent)
    more = settle(_links_between(marked, texts, placed, roots, n_words, percent))
    if not more.isEmpty():
        roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    roots = classes.select("set_id", "doc_id").join(roots, F.col("doc_id") == F.col("node"), "left")
    roots = roots.select("set_id", F.coalesce("root", "doc_id").alias("component_id"))
    found = sets.select("doc_id", "n_shingles", "set_id").join(roots, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    kept = F.coalesce(component == F.col("doc_id"), F.lit(True))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), n_words=4)
