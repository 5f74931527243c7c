"""Remove every byte of strings of a given length that occur more than once in a corpus.

Strings of ``length`` bytes are sent to where their copies are: each goes by the smallest hash among
its runs of KEY bytes, which equal strings share. Neighbouring strings with the same key travel as
one context.

1. Only keys that occur twice are followed up. Contexts that are equal as a whole are repeated as a
   whole and need no further work.
2. The other contexts are dealt to shards by their keys. Each shard's suffix array, built by induced
   sorting, and its permuted common prefixes show the strings that start more than once.
3. Keys with very many different contexts (the edges of a common passage) would not fit a shard. Their
   contexts go through the same steps with longer keys, the last of which are the whole strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.byte_runs import cut_runs, merged
from loglens.llm.common import read_table, settle
from loglens.llm.hashing import RangeHashes, slices
from loglens.llm.suffix_arrays import repeated_starts

LENGTH = 200
KEY = 64
# Contexts of one key that a shard takes, and about how many contexts a shard has in all.
MOST_CONTEXTS, SHARD_CONTEXTS = 500, 3000


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def contexts(texts: list[bytes], length: int, key_length: int) -> tuple[np.ndarray, ...]:
    """(owner, start, end, key, digest, loops) of all contexts in the texts.

    Each string of ``length`` bytes lies in one context, and equal strings lie in contexts of equal
    keys. ``loops`` tells whether a context holds its key twice, so that it may repeat itself.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2 + (np.empty(0, bool),)
    parts = RangeHashes(data).all_of(key_length)
    width = length - key_length + 1
    keys = _window_minima(parts, width)
    ends = np.cumsum(sizes)
    # Contexts break where the key changes and where a string would leave its text.
    inside = np.zeros(len(keys) + 1, np.int8)
    long = sizes >= length
    np.add.at(inside, (ends - sizes)[long], 1)
    np.add.at(inside, (ends - length + 1)[long], -1)
    begins = (ends - sizes)[long]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    new[begins] = True
    inside = np.cumsum(inside[:-1]) > 0
    first = np.flatnonzero(new & inside)
    last = np.append(np.flatnonzero(new)[1:], len(keys))[np.searchsorted(np.flatnonzero(new), first)]
    owner = np.searchsorted(ends, first, side="right")
    last = np.minimum(last, ends[owner] - length + 1)  # one after the last string's start
    end = last + length - 1
    key = keys[first]
    # Places of the keys: a table of their low bits leaves few others, which are then compared.
    seen = np.zeros(1 << 18, bool)
    seen[key & np.uint64(0x3FFFF)] = True
    places = np.flatnonzero(seen[parts & np.uint64(0x3FFFF)])
    ranks = np.unique(np.concatenate([key, parts[places]]), return_inverse=True)[1]
    own, found = ranks[: len(key)] * len(data), np.sort(ranks[len(key) :] * len(data) + places)
    held = np.searchsorted(found, own + end - key_length, side="right") - np.searchsorted(found, own + first)
    begin = (ends - sizes)[owner]
    digest = RangeHashes(data ^ 0x55)(first, end)
    return owner, first - begin, end - begin, key, digest, held > 1


def _placed(docs: DataFrame, length: int, key_length: int) -> DataFrame:
    """Contexts of all texts: key, digest, loops, text_id, copies, start, end."""

    names = ["key", "digest", "loops", "text_id", "copies", "start", "end"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column("text")]
            for first, last in slices(texts, 1 << 16):
                owner, start, end, key, digest, loops = contexts(texts[first:last], length, key_length)
                columns = [
                    pa.array(key.view(np.int64)),
                    pa.array(digest.view(np.int64)),
                    pa.array(loops),
                    *(batch.column(name).take(pa.array(owner + first)) for name in ("text_id", "copies")),
                    pa.array(start.astype(np.int32)),
                    pa.array(end.astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "key long, digest long, loops boolean, text_id long, copies long, start int, end int"
    return docs.select("text_id", "text", "copies").mapInArrow(build, schema)


def _pieces(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Bytes of the wanted contexts: key, digest, copies, members, piece."""
    wanted = wanted.groupBy("text_id").agg(
        F.collect_list(F.struct("key", "digest", "copies", "members", "start", "end")).alias("wanted")
    )

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, own in zip(batch.column("text"), batch.column("wanted").to_pylist()):
                raw = text.as_buffer().to_pybytes()
                rows += [(w["key"], w["digest"], w["copies"], w["members"], raw[w["start"] : w["end"]]) for w in own]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "digest", "copies", "members", "piece"])

    texts = docs.join(wanted, "text_id").select("text", "wanted")
    return texts.mapInArrow(take, "key long, digest long, copies long, members long, piece binary").distinct()


FOUND = "key long, digest long, runs array<struct<from:int,to:int>>"


def _covered(starts: np.ndarray, length: int) -> list[dict[str, int]]:
    return [{"from": int(a), "to": int(b)} for a, b in zip(*merged(starts, starts + length))]


def _by_suffix_arrays(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated runs of each piece, from the suffix arrays of shards that hold whole keys."""
    n_shards = pieces.count() // SHARD_CONTEXTS + 1

    def sort(shard: pd.DataFrame) -> pd.DataFrame:
        found = repeated_starts(shard["piece"].tolist(), length)
        out = shard[["key", "digest"]].assign(runs=[_covered(starts, length) for starts in found])
        return out[out["runs"].str.len() > 0]

    return pieces.groupBy(F.pmod(F.xxhash64("key"), F.lit(n_shards))).applyInPandas(sort, FOUND)


def _by_longer_keys(pieces: DataFrame, length: int, key_length: int) -> DataFrame:
    """Repeated runs of the pieces of very common keys, which longer keys tell apart."""
    texts = pieces.select(F.xxhash64("key", "digest").alias("text_id"), F.col("piece").alias("text"), "copies")
    longer = length - (length - key_length) // 8
    runs = repeated_runs(texts, length, longer).distinct()
    runs = runs.groupBy("text_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def join(starts: pd.Series, ends: pd.Series) -> pd.Series:
        both = [merged(np.asarray(a), np.asarray(b)) for a, b in zip(starts, ends)]
        return pd.Series([[{"from": int(i), "to": int(j)} for i, j in zip(*r)] for r in both])

    runs = runs.select("text_id", F.pandas_udf(join, "array<struct<from:int,to:int>>")("starts", "ends").alias("runs"))
    owners = pieces.select("key", "digest", F.xxhash64("key", "digest").alias("text_id"))
    return owners.join(runs, "text_id").select("key", "digest", "runs")


def repeated_runs(texts: DataFrame, length: int = LENGTH, key_length: int = KEY) -> DataFrame:
    """(text_id, start, end) of byte runs made of strings that start more than once in the texts.

    ``texts`` has text_id, text and copies, the times that the text counts.
    """
    key_length = min(key_length, length)
    placed = _placed(texts, length, key_length)
    often = placed.groupBy("key").agg(F.sum("copies").alias("n"), F.max("loops").alias("loop"))
    often = settle(often.where("n > 1 or loop").select("key"))
    held = settle(placed.join(often, "key"))
    if key_length == length:  # the key is the string itself
        return held.select("text_id", "start", "end")
    classes = held.groupBy("key", "digest").agg(
        F.sum("copies").alias("copies"),
        F.max("loops").alias("loops"),
        F.min(F.struct("text_id", "start", "end")).alias("place"),
    )
    classes = settle(classes)
    keys = classes.groupBy("key").agg(
        F.count("*").alias("members"), F.min("copies").alias("least"), F.max("loops").alias("loop")
    )
    keys = keys.where("least = 1 and (members > 1 or loop)")
    wanted = classes.join(keys, "key").select("key", "digest", "copies", "members", "place.*")
    pieces = settle(_pieces(texts, wanted))
    common = pieces.where(F.col("members") > MOST_CONTEXTS)
    found = _by_suffix_arrays(pieces.where(F.col("members") <= MOST_CONTEXTS), length)
    if not common.isEmpty():
        found = found.union(_by_longer_keys(common, length, key_length))
    single = held.join(settle(found), ["key", "digest"]).select("text_id", "start", F.explode("runs").alias("run"))
    single = single.select(
        "text_id", (F.col("start") + F.col("run.from")).alias("start"), (F.col("start") + F.col("run.to")).alias("end")
    )
    copied = held.join(classes.where("copies > 1").select("key", "digest"), ["key", "digest"])
    return single.union(copied.select("text_id", "start", "end"))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` needs doc_id and text, taken as UTF-8 bytes. Strings lie within one document, may overlap
    and are judged on the input. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept, the remaining bytes. Null texts count as empty; texts shorter than ``length`` stay. Repeated
    rows repeat each other's strings. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_id"))
    return cut_runs(docs, repeated_runs(docs.withColumn("copies", F.lit(1).cast("long")), length))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes in strings of 200 that occur again, and a digest of the rest."""
    cut = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
