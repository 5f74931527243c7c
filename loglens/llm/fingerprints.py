"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint keeps the k smallest distinct shingle hashes of a text. Fingerprints of parts merge
into that of the whole, and two of them give an estimate of resemblance, containment and the number
of distinct shingles (the standard error of a resemblance r is sqrt(r * (1 - r) / k)).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import read_table
from loglens.llm.hashing import shingle_sets

SHINGLE_WORDS = 5
SIZE = 256
HASH_BITS = 48
# Neighbours in doc_id order are found within ranges of about so many rows.
RANGE_ROWS = 1000
MOST_RANGES = 10_000


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Bottom-k sketch of a set of shingle hashes."""
    return np.unique(shingles >> np.uint64(64 - HASH_BITS))[:SIZE]


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sketch of the union of two sets."""
    return np.union1d(a, b)[:SIZE]


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated overlap of two sets as a share of their union; 1 for two empty sets."""
    union = merge(a, b)
    if not len(union):
        return 1.0
    both = np.intersect1d(a, b, assume_unique=True)
    return float(np.isin(union, both, assume_unique=True).mean())


def distinct_count(a: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below k."""
    return float(len(a)) if len(a) < SIZE else (SIZE - 1) / ((float(a[-1]) + 1) / 2.0**HASH_BITS)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first set that the second one holds; 1 if the first is empty."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b) * distinct_count(merge(a, b)) / distinct_count(a))


def to_text(a: np.ndarray) -> str:
    """A fingerprint as text: base64 of its hashes, 8 characters each."""
    return base64.b64encode(a.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    """The fingerprint that :func:`to_text` wrote."""
    raw = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def fingerprint(docs: DataFrame, out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` to each row; null and empty texts have an empty one."""

    def build(texts: pd.Series) -> pd.Series:
        return pd.Series([to_text(sketch(s)) for s in shingle_sets(list(texts), SHINGLE_WORDS)], dtype=object)

    return docs.withColumn(out, F.pandas_udf(build, "string")("text"))


def _with_next(docs: DataFrame) -> DataFrame:
    """Rows dealt out by ranges of doc_id; each range also gets the row that follows its last one.

    Rows are ordered by falling doc_id, and the first follows the last. Returns columns place
    (range), guest (whether the row only follows), doc_id and text, sorted within partitions.
    """
    ids = docs.select(F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).cast("long").alias("id"))
    n_ranges = min(MOST_RANGES, ids.count() // RANGE_ROWS + 1)
    shares = [i / n_ranges for i in range(1, n_ranges)]
    cuts = (ids.agg(F.percentile_approx("id", shares, 100_000)).first()[0] or []) if shares else []
    cuts = np.unique(np.array(cuts, np.int64))

    def range_of(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, values.to_numpy()).astype(np.int32))

    tops = ids.groupBy(F.pandas_udf(range_of, "int")("id").alias("place")).agg(F.max("id").alias("top")).collect()
    tops = sorted((row["place"], row["top"]) for row in tops)  # at most MOST_RANGES rows
    follows = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}

    def places(values: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, values.to_numpy())
        return pd.Series(
            [[p] if v not in follows else [p, -1 - follows[v]] for v, p in zip(values.tolist(), own.tolist())]
        )

    to = F.explode(F.pandas_udf(places, "array<int>")(F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).cast("long")))
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", to.alias("to"))
    dealt = dealt.select(
        F.when(F.col("to") < 0, -1 - F.col("to")).otherwise(F.col("to")).alias("place"),
        (F.col("to") < 0).alias("guest"),
        "doc_id",
        "text",
    )
    order = [F.col("place"), F.col("guest"), F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    return dealt.repartition("place").sortWithinPartitions(*order)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare both.

    The edited text replaces the last third (rounded down) of the code points by the first as many of
    the next document in falling doc_id order. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next: estimated resemblance to the edited text and to
    the next document. Null texts count as empty. A table of one row follows itself.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for whole in batches:
            for first in range(0, len(whole), 500):
                batch = whole.slice(first, 500)
                texts = [t or "" for t in batch.column("text").to_pylist()]
                marks = zip(batch.column("place").to_pylist(), batch.column("guest").to_pylist())
                done = []
                sketches = [sketch(s) for s in shingle_sets(texts, SHINGLE_WORDS)]
                for (place, guest), doc, text, own in zip(marks, batch.column("doc_id").to_pylist(), texts, sketches):
                    if held is not None and held[0] == place:
                        _, _, before, print_before = held
                        third = len(before) // 3
                        edited = before[: len(before) - third] + text[:third]
                        done.append((*held[1:], edited, resemblance(print_before, own)))
                    held = None if guest else (place, doc, text, own)
                yield _compared(done)

    schema = """doc_id long, n_chars long, edited_sha256 string, fingerprint string,
        edited_fingerprint string, near_edited double, near_next double"""
    return _with_next(docs).mapInArrow(compare, schema)


def _compared(done: list[tuple]) -> pa.RecordBatch:
    edited = [sketch(s) for s in shingle_sets([d[3] for d in done], SHINGLE_WORDS)]
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array([d[0] for d in done], pa.int64()),
            "n_chars": pa.array([len(d[1]) for d in done], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(d[3].encode()).hexdigest() for d in done], pa.string()),
            "fingerprint": pa.array([to_text(d[2]) for d in done], pa.string()),
            "edited_fingerprint": pa.array([to_text(e) for e in edited], pa.string()),
            "near_edited": pa.array([resemblance(d[2], e) for d, e in zip(done, edited)], pa.float64()),
            "near_next": pa.array([d[4] for d in done], pa.float64()),
        }
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of their edited and next texts."""
    return compare_with_edits(read_table(spark, data_dir, "documents").select("doc_id", "text"))
