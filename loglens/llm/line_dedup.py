"""Remove lines that many documents share.

Line hashes are dealt out by range. The task of a range has two Bloom filters: one holds what was seen,
the other what was seen again. The second filters of all ranges are gathered, and only lines that they
report are shuffled; their documents are counted exactly by a 128-bit digest of the line. A false report
costs a few bytes of shuffle and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loglens.llm.common import join_dealt, read_table, settle

MIN_DOCS = 10
# Hashes of one range, and the bits of each of its two filters. More lines make more ranges.
RANGE_LINES, RANGE_BITS = 1 << 22, 1 << 26
# Bits of all gathered filters together (128 MB). Where the ranges have more, each filter is folded to its
# share. They hold only what was seen again, so they fill with the number of different repeated lines.
MOST_BITS = 1 << 30
HASHES = 3

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(text: Column) -> Column:
    """Lines of a text as they are compared: outer ASCII white space cut, A-Z in lower case."""
    lines = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), "\n", -1)
    return F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")))


def text_id() -> Column:
    """Digest of a document's id and text. Repeated rows share it; copies under other ids do not."""
    return F.unhex(F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text"))).alias("text_id")


def _bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Filter positions of each hash: one row for each of the HASHES functions."""
    h = hashes.view(np.uint64)
    step = (h >> np.uint64(33)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) & np.uint64(n_bits - 1) for i in range(HASHES)])


def _range_of(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """The range of each hash: its first bits. ``n_ranges`` is a power of two."""
    if n_ranges == 1:
        return np.zeros(len(hashes), np.int64)
    return (hashes.view(np.uint64) >> np.uint64(65 - n_ranges.bit_length())).astype(np.int64)


def line_hashes(hashes: DataFrame) -> DataFrame:
    """Hashes of lines, from one array for each document.

    Each batch of documents gives a hash once, or twice if several of its documents have it.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values = column.flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
            order = np.lexsort((owner, values))
            values, owner = values[order], owner[order]
            fresh = np.ones(len(values), bool)  # a document counts once for each of its lines
            fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
            once, counts = np.unique(values[fresh], return_counts=True)
            yield pa.RecordBatch.from_pydict({"hash": np.concatenate([once, once[counts > 1]])})

    return hashes.mapInArrow(build, "hash long")


class RepeatedFilter(NamedTuple):
    """What was seen again: for each range of hashes the bits of its filter, packed into bytes."""

    held: np.ndarray

    def reports(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may have been seen again."""
        n_ranges, n_bytes = self.held.shape
        at = _bits(hashes, 8 * n_bytes)
        own = _range_of(hashes, n_ranges)
        return ((self.held[own, at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def repeated_filter(hashes: DataFrame) -> RepeatedFilter:
    """The filter of the values that occur twice at least in the column ``hash``.

    A task holds the two filters of one range, whatever the number of ranges, and returns the second. The
    result has MOST_BITS bits at most and is gathered on the driver to be broadcast.
    """
    n_ranges = 1 << max(0, (hashes.count() - 1) // RANGE_LINES).bit_length()
    n_bits = min(RANGE_BITS, max(8, MOST_BITS // n_ranges))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again, own = np.zeros(RANGE_BITS, bool), np.zeros(RANGE_BITS, bool), None
        for batch in batches:
            if len(batch):
                values, counts = np.unique(batch.column("hash").to_numpy(), return_counts=True)
                own = int(_range_of(values[:1], n_ranges)[0])
                at = _bits(values, RANGE_BITS)
                again[at[:, (counts > 1) | once[at].all(axis=0)]] = True
                once[at] = True
        if own is not None:
            folded = np.packbits(again.reshape(-1, n_bits).any(axis=0), bitorder="little")
            yield pa.RecordBatch.from_pydict({"range": pa.array([own], pa.int32()), "again": [folded.tobytes()]})

    own = F.shiftrightunsigned("hash", 65 - n_ranges.bit_length()) if n_ranges > 1 else F.lit(0)
    filters = hashes.repartitionById(n_ranges, own.cast("int")).mapInArrow(build, "range int, again binary")
    held = np.zeros((n_ranges, n_bits // 8), np.uint8)
    for row in filters.collect():
        held[row["range"]] = np.frombuffer(row["again"], np.uint8)
    return RepeatedFilter(held)


def repeated_lines(docs: DataFrame, min_docs: int, keep_first: bool) -> DataFrame:
    """(text_id, lines): numbers of the lines to drop, for every document that has some."""
    spark = docs.sparkSession
    hashed = docs.select(F.transform(line_keys(F.col("text")), lambda k: F.xxhash64(k)).alias("hashes"))
    shared = spark.sparkContext.broadcast(repeated_filter(settle(line_hashes(hashed))))

    @F.pandas_udf("array<struct<line:int,fresh:boolean>>")
    def suspects(hashes: pd.Series) -> pd.Series:
        found = []
        for h in hashes:
            h = np.asarray(h, np.int64)
            first = np.zeros(len(h), bool)
            first[np.unique(h, return_index=True)[1]] = True
            found.append([{"line": int(i), "fresh": bool(first[i])} for i in np.flatnonzero(shared.value.reports(h))])
        return pd.Series(found)

    keyed = docs.select("doc_id", text_id(), line_keys(F.col("text")).alias("keys"))
    keyed = keyed.withColumn("found", suspects(F.transform("keys", lambda k: F.xxhash64(k))))
    lines = F.transform(
        "found",
        lambda s: F.struct(s["line"].alias("line"), s["fresh"].alias("fresh"), F.get("keys", s["line"]).alias("key")),
    )
    lines = keyed.select("doc_id", "text_id", F.explode(lines).alias("s")).where(F.length("s.key") >= 1)
    lines = settle(
        lines.select("doc_id", "text_id", "s.line", "s.fresh", F.unhex(F.md5("s.key")).alias("key"))
    )
    place = F.struct("doc_id", "text_id")
    often = lines.groupBy("key").agg(F.sum(F.col("fresh").cast("int")).alias("n"), F.min(place).alias("first"))
    often = often.where(F.col("n") >= min_docs)
    dropped = join_dealt(lines, often, ["key"], "text_id")
    if keep_first:
        dropped = dropped.where(~place.eqNullSafe(F.col("first")))
    return dropped.groupBy("text_id").agg(F.collect_set("line").alias("lines"))


def _without(text: pd.Series, lines: pd.Series) -> pd.Series:
    def cut(t: str | None, drop: np.ndarray | None) -> str | None:
        if t is None or drop is None:
            return None
        gone = set(drop.tolist())
        return "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone)

    return pd.Series([cut(t, d) for t, d in zip(text, lines)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents.

    ``docs`` needs doc_id and text; all its columns are returned, ``text`` with the other lines
    joined by newlines, and ``n_lines`` and ``n_dropped`` beside them. Lines are compared without
    outer ASCII white space and with A-Z in lower case; lines that are then empty always stay. A
    line repeated within one document counts once. With ``keep_first`` the first document with a key,
    by doc_id, keeps all its lines of that key, so that one of several copies stays whole. A null text is
    one empty line and stays null. Repeated rows count as documents of their own; an empty table gives an
    empty result. Columns of ``docs`` named n_lines or n_dropped give way to the new ones.
    """
    gone = repeated_lines(docs, min_docs, keep_first)
    # The row travels as one column, so that none of its own names can clash with these.
    out = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), text_id(), "text")
    out = out.join(gone, "text_id", "left")
    without = F.pandas_udf(_without, StringType())
    touched = F.when(F.col("lines").isNotNull(), F.col("text"))
    text = F.when(F.col("lines").isNull(), F.col("text")).otherwise(without(touched, F.col("lines")))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    columns = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c not in COUNTS]
    return out.select(
        *columns,
        F.coalesce(n_lines, F.lit(1)).cast("bigint").alias("n_lines"),
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).cast("bigint").alias("n_dropped"),
    )


COUNTS = ("n_lines", "n_dropped")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them other documents share, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs)
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
