"""Remove passages that stand in an earlier document, by content-defined chunks.

Texts are cut behind the least of WINDOW rolling hashes in a row. Such cuts depend on nearby bytes
only, so that two texts with a passage in common cut it alike, and one of 2 * WINDOW + GRAM bytes or
so has a whole chunk in common for certain. Chunks are compared by a 128-bit digest; the first one in
doc_id order stays. Where a run of repeated chunks ends, the bytes around it are compared with those
around the first one, so that a passage goes from its first byte to its last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from loglens.llm.byte_runs import cut_runs
from loglens.llm.common import DEALS, read_table, settle
from loglens.llm.hashing import RangeHashes, slices

# A chunk reaches from the GRAM bytes before one cut to the next cut, over MOST_CHUNK bytes at most.
GRAM, WINDOW, MOST_CHUNK = 32, 128, 512
# Cuts behind equal hashes are LEAST_PERIOD bytes apart at least: "-----" is not cut at each byte.
LEAST_PERIOD = 24
# Bytes compared on each side of a run. A passage has its first whole chunk within GRAM + WINDOW bytes.
REACH = 256
# Shorter repeated passages than LEAST_RUN bytes stay: they are phrases.
LEAST_RUN = 120
# The uses of a chunk that more places than this repeat are dealt out in the join with its surroundings.
MANY = 200

# A digest that more than one in so many repeated chunks have is hot: there are no more of them than that.
MOST_HOT = 1000

_GEAR = np.random.default_rng(3).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash after each byte: twice the last one plus a random number for the byte, in 32 bits."""
    h = _GEAR[data]
    for k in (1, 2, 4, 8, 16):  # sums over 2, 4, ... 32 bytes
        longer = h.copy()
        longer[k:] += h[:-k] << np.uint32(k)
        h = longer
    return h


def _over_window(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or greatest of every WINDOW values in a row; WINDOW is a power of two."""
    width = 1
    while width < WINDOW:
        values = pick(values[:-width], values[width:])
        width *= 2
    return values


def chunk_ranges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the chunks of one text, never within a character."""
    data = np.frombuffer(text, np.uint8)
    size, cuts = len(data), np.empty(0, np.int64)
    inner = (data & 0xC0) == 0x80
    if size > GRAM + WINDOW:
        hashes = gear_hashes(data)[GRAM - 1 :]
        least = np.pad(_over_window(np.minimum, hashes), WINDOW - 1)
        at = np.flatnonzero(_over_window(np.maximum, least) == hashes)
        apart = np.ones(len(at), bool)
        apart[1:] = (hashes[at[1:]] != hashes[at[:-1]]) | (np.diff(at) >= LEAST_PERIOD)
        cuts = at[apart] + GRAM
        for _ in range(3):
            cuts = cuts + inner[np.minimum(cuts, size - 1)]
        cuts = np.unique(cuts[cuts < size])
    edges = np.concatenate([[0], cuts, [size]])
    if np.diff(edges).max() > MOST_CHUNK:
        parts = [np.arange(a, b, MOST_CHUNK) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
        edges = np.concatenate([*parts, [size]])
        for _ in range(3):
            edges[:-1] -= inner[edges[:-1]]
    starts = np.maximum(edges[:-1] - GRAM, 0)
    for _ in range(3):
        starts = starts + inner[starts]
    return starts, edges[1:]


def chunks(docs: DataFrame) -> DataFrame:
    """(digest, check, doc_id, text_id, start, end) of every chunk; digest and check are its hashes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column("text")]
            for first, last in slices(texts):
                data = np.frombuffer(b"".join(texts[first:last]), np.uint8)
                rows, starts, ends, base = [], [], [], 0
                for row, text in enumerate(texts[first:last], first):
                    if text:
                        start, end = chunk_ranges(text)
                        starts.append(start + base)
                        ends.append(end + base)
                        rows.append((row, len(end), base))
                    base += len(text)
                if not rows:
                    continue
                start, end = np.concatenate(starts), np.concatenate(ends)
                at, count, begin = np.array(rows).T
                at, begin = pa.array(np.repeat(at, count)), np.repeat(begin, count)
                both = (RangeHashes(d)(start, end).view(np.int64) for d in (data, data ^ 0x55))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(h) for h in both),
                        batch.column("doc_id").take(at),
                        batch.column("text_id").take(at),
                        pa.array((start - begin).astype(np.int32)),
                        pa.array((end - begin).astype(np.int32)),
                    ],
                    names=["digest", "check", "doc_id", "text_id", "start", "end"],
                )

    schema = "digest long, check long, doc_id long, text_id long, start int, end int"
    return docs.mapInArrow(build, schema)


def surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Adds ``near`` to places (text_id, at, ahead, deal): the REACH bytes from there on, or those before, last first."""
    places = places.distinct().groupBy("text_id").agg(F.collect_list(F.struct("at", "ahead", "deal")).alias("places"))
    columns = [F.col(f"places.{name}").alias(name) for name in ("at", "ahead", "deal")]
    wanted = docs.join(places, "text_id").select("text_id", "text", *columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for text, places, sides in zip(*(batch.column(name) for name in ("text", "at", "ahead"))):
                raw = text.as_buffer().to_pybytes()
                for at, ahead in zip(places.as_py(), sides.as_py()):
                    if ahead:
                        end = min(at + REACH, len(raw))
                        while end < len(raw) and raw[end] & 0xC0 == 0x80:
                            end -= 1
                        near.append(raw[at:end])
                    else:
                        near.append(raw[max(0, at - REACH) : at][::-1])
            counts = np.diff(batch.column("at").offsets.to_numpy())
            owner = pa.array(np.repeat(np.arange(len(batch)), counts))
            flat = (batch.column(name).flatten() for name in ("at", "ahead", "deal"))
            columns = [batch.column("text_id").take(owner), *flat, pa.array(near, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["text_id", "at", "ahead", "deal", "near"])

    return wanted.mapInArrow(read, "text_id long, at int, ahead boolean, deal int, near binary")


@F.pandas_udf(IntegerType())
def common_bytes(own: pd.Series, other: pd.Series, ahead: pd.Series) -> pd.Series:
    """How many bytes two surroundings have in common from their place on, in whole characters."""
    found = []
    for a, b, forward in zip(own, other, ahead):
        n = min(len(a), len(b))
        differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
        n = int(differ.argmax()) if differ.any() else n
        if forward:
            while 0 < n < len(a) and a[n] & 0xC0 == 0x80:
                n -= 1
        else:
            while n and a[n - 1] & 0xC0 == 0x80:
                n -= 1
        found.append(n)
    return pd.Series(found, dtype="int32")


def extensions(docs: DataFrame, again: DataFrame) -> DataFrame:
    """(text_id, start, end) of the bytes beside repeated chunks that also stand beside their first places.

    ``again`` has text_id, start and end, the first place (first_text, first_start), and n, the number
    of places. A chunk that goes on from its neighbour in the same first text needs no comparison there.
    """
    order = Window.partitionBy("text_id").orderBy("start", "end")
    deal = F.when(F.col("n") > MANY, F.pmod(F.xxhash64("text_id"), F.lit(DEALS))).otherwise(0).cast("int")
    shift = F.col("first_start") - F.col("start")
    again = again.select("*", F.struct("first_text", shift.alias("shift")).alias("along"), deal.alias("deal"))
    before = (F.lag("along").over(order) == F.col("along")) & (F.lag("end").over(order) >= F.col("start"))
    behind = (F.lead("along").over(order) == F.col("along")) & (F.lead("start").over(order) <= F.col("end"))
    again = again.select("*", before.alias("before"), behind.alias("behind"))
    sides = F.array(
        F.struct(F.col("start").alias("at"), F.lit(False).alias("ahead"), F.col("before").alias("known")),
        F.struct(F.col("end").alias("at"), F.lit(True).alias("ahead"), F.col("behind").alias("known")),
    )
    open_ends = again.select("text_id", "along.*", "deal", F.explode(sides).alias("s"))
    open_ends = open_ends.where(~F.coalesce("s.known", F.lit(False))).select(
        "text_id", "s.at", "s.ahead", "first_text", (F.col("s.at") + F.col("shift")).alias("first_at"), "deal"
    )
    open_ends = settle(open_ends)
    own = open_ends.select("text_id", "at", "ahead", F.lit(0).alias("deal"))
    first = open_ends.select(F.col("first_text").alias("text_id"), F.col("first_at").alias("at"), "ahead", "deal")
    near = settle(surroundings(docs, own.union(first)))
    there = near.select(
        F.col("text_id").alias("first_text"), F.col("at").alias("first_at"), "ahead", "deal", F.col("near").alias("there")
    )
    here = near.where("deal = 0").drop("deal")
    pairs = open_ends.join(there, ["first_text", "first_at", "ahead", "deal"]).join(here, ["text_id", "at", "ahead"])
    pairs = pairs.select("text_id", "at", "ahead", common_bytes("near", "there", "ahead").alias("same")).where("same > 0")
    start = F.when(F.col("ahead"), F.col("at")).otherwise(F.col("at") - F.col("same"))
    return pairs.select("text_id", start.alias("start"), (start + F.col("same")).alias("end"))


def _deals(hot: Column) -> Column:
    """All deals for a hot digest, the first one for another."""
    return F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(DEALS - 1))).otherwise(F.array(F.lit(0))))


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Chunks that stand elsewhere too, but for the first one of each, beside the place of that one.

    Digests alone are counted first. Chunks are shuffled whole once, and only those with a repeated digest
    go on. Chunks with a hot digest are dealt out over several tasks.
    """
    counts = settle(chunks(docs).groupBy("digest").agg(F.count("*").alias("n")).where("n > 1"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    counts = counts.select("digest", (F.col("n") * MOST_HOT > total).alias("hot"))
    hot = F.broadcast(counts.where("hot"))  # at most MOST_HOT rows
    deal = F.when(F.col("hot"), F.pmod(F.xxhash64("text_id"), F.lit(DEALS))).otherwise(0).cast("int")
    found = chunks(docs).join(hot, "digest", "left").withColumn("deal", deal).drop("hot")
    found = settle(found.join(counts.select("*", _deals(F.col("hot")).alias("deal")), ["digest", "deal"]))
    place = F.struct("doc_id", "text_id", "start")
    first = found.groupBy("digest", "check").agg(F.count("*").alias("n"), F.min(place).alias("first"), F.max("hot").alias("hot"))
    first = first.where("n > 1").select("digest", "check", "n", "first", _deals(F.col("hot")).alias("deal"))
    again = found.join(first, ["digest", "check", "deal"]).where(~place.eqNullSafe(F.col("first")))
    return again.select(
        "text_id", "start", "end", "n", F.col("first.text_id").alias("first_text"), F.col("first.start").alias("first_start")
    )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove passages that stand in a document with a smaller doc_id, or earlier in the same one.

    ``docs`` needs a unique doc_id and text. Returns doc_id, n_bytes, n_removed, n_spans and text,
    what is left of the text. Null and empty texts give an empty text. Rows without a doc_id come
    first. An empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.withColumn("text_id", F.xxhash64("doc_id", "text"))
    again = settle(repeated_chunks(rows))
    runs = again.select("text_id", "start", "end").union(extensions(rows, again))
    cut = cut_runs(rows, runs, LEAST_RUN)
    return cut.withColumn("text", F.col("kept").cast("string")).drop("kept")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents"))
