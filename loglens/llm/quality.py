"""Classify document quality with histogram gradient-boosted trees over document statistics.

The statistics of every text are computed in one pass. The trees are fitted on a bounded sample of
labelled rows, on binned statistics, and stored as flat arrays, which score whole batches at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import read_table, settle
from loglens.llm.hashing import slices, word_hashes

# Most labelled rows that the trees are fitted on, the first by a hash of their doc_id.
SAMPLE_ROWS = 40_000
TREES, DEPTH, BINS, RATE, LEAST_WEIGHT, SHRINK = 80, 4, 64, 0.15, 4.0, 1.0

STATISTICS = (
    "bytes", "words", "lines", "word_bytes", "line_words", "lower", "upper", "digit", "space", "stop",
    "mark", "symbol", "other", "distinct_words", "commonest_word", "repeated_words", "short_lines", "longest_line",
)

_CLASS = np.full(256, 7)
for _k, _chars in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\x0b\x0c", b".,", b"!?;:'\"()-")
):
    _CLASS[list(_chars)] = _k
_CLASS[[c for c in range(33, 127) if _CLASS[c] == 7]] = 6


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row of STATISTICS for each text; null and empty texts have zeros."""
    raw = [t.encode("utf-8", "replace") if t else b"" for t in texts]
    parts = [np.empty((0, len(STATISTICS)))]
    for first, end in slices(raw):
        part = raw[first:end]
        sizes = np.array([len(t) for t in part])
        data = np.frombuffer(b"".join(part), np.uint8)
        owner = np.repeat(np.arange(len(part)), sizes)
        shares = np.bincount(owner * 8 + _CLASS[data], minlength=8 * len(part)).reshape(-1, 8) / np.maximum(sizes, 1)[:, None]
        words, word_owner = word_hashes(part)
        n_words = np.bincount(word_owner, minlength=len(part))
        begins = np.cumsum(n_words) - n_words
        rows = []
        for text, begin, count in zip(part, begins, n_words):
            own = np.sort(words[begin : begin + count])
            new = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])) if count else np.empty(0, int)
            counts = np.diff(np.append(new, count)) if count else np.zeros(1)
            lengths = [len(line) for line in text.split(b"\n")]
            some = max(count, 1)
            rows.append(
                (
                    len(lengths),
                    len(text) / some,
                    count / len(lengths),
                    len(new) / some,
                    counts.max() / some,
                    counts[counts > 1].sum() / some,
                    sum(n < 40 for n in lengths) / len(lengths),
                    max(lengths),
                )
            )
        rest = np.array(rows, float)
        parts.append(np.column_stack([sizes, n_words, rest[:, :3], shares, rest[:, 3:]]))
    return np.concatenate(parts)


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, statistics) of every row."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = statistics(batch.column("text").to_pylist())
            column = pa.array(list(values), pa.list_(pa.float64()))
            ids = [batch.column("doc_id"), batch.column("text_id")]
            yield pa.RecordBatch.from_arrays([*ids, column], names=["doc_id", "text_id", "statistics"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    return chosen.mapInArrow(build, "doc_id long, text_id long, statistics array<double>")


@dataclass
class Forest:
    """Complete binary trees of one depth as arrays: nodes by level, then leaves."""

    feature: np.ndarray  # trees x (2**depth - 1)
    threshold: np.ndarray
    leaf: np.ndarray  # trees x 2**depth
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.start)
        depth = self.leaf.shape[1].bit_length() - 1
        every = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), int)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_forest(rows: np.ndarray, labels: np.ndarray) -> Forest:
    """Fit boosted trees for the logistic loss; without both labels the score is constant."""
    labels = labels.astype(float)
    rate = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(rate / (1 - rate)))
    inner = 2**DEPTH - 1
    if len(labels) < 2 or labels.min() == labels.max():
        return Forest(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
    n_features = rows.shape[1]
    flat = binned + np.arange(n_features) * BINS
    features, thresholds, leaves = [], [], []
    score = np.full(len(labels), start)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-score))
        slope, weight = labels - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(labels), int)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            cells = ((node - first)[:, None] * n_features * BINS + flat).ravel()
            shape = (width, n_features, BINS)
            g, h = (
                np.bincount(cells, np.repeat(v, n_features), width * n_features * BINS).reshape(shape).cumsum(axis=2)
                for v in (slope, weight)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + SHRINK) + (all_g - g) ** 2 / (all_h - h + SHRINK) - all_g**2 / (all_h + SHRINK)
            gain[(h < LEAST_WEIGHT) | (all_h - h < LEAST_WEIGHT)] = 0
            for k, best in enumerate(gain.reshape(width, -1).argmax(axis=1)):
                f, b = divmod(int(best), BINS)
                if gain[k, f, b] > 1e-6 and b < len(edges[f]):
                    feature[first + k], threshold[first + k] = f, edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        node -= inner
        g, h = np.bincount(node, slope, inner + 1), np.bincount(node, weight, inner + 1)
        leaf = RATE * g / (h + SHRINK)
        score += leaf[node]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Forest(np.stack(features), np.stack(thresholds), np.stack(leaves), start)


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for evaluation and never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(stats: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Forest:
    """Fit the trees on at most ``sample_rows`` labelled documents that are not held out."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = stats.join(known, "doc_id").where(~is_held_out())
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "text_id").limit(sample_rows)
    sample = rows.select("statistics", "quality").toPandas()
    if not len(sample):
        return fit_forest(np.zeros((0, len(STATISTICS))), np.zeros(0))
    return fit_forest(np.stack(sample["statistics"]), sample["quality"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every document: doc_id, text_id (xxhash64 of the text), held_out, score and predicted.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1, null: unknown). Only the
    text is an input of the score; null and empty texts are scored like any other. Without labels
    every score is 0.5. An empty table gives an empty result.
    """
    stats = settle(with_statistics(docs))
    forest = train(stats, labels, sample_rows)

    def score(column: pd.Series) -> pd.Series:
        return pd.Series(forest.scores(np.stack(column))) if len(column) else pd.Series([], dtype=float)

    scored = stats.withColumn("score", F.pandas_udf(score, "double")("statistics"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", "text_id", is_held_out().alias("held_out"), "score", predicted)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return score_quality(docs, labels).drop("text_id")


def good_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that the classifier does not reject, with their columns unchanged."""
    forest = train(settle(with_statistics(docs)), labels, sample_rows)

    def good(texts: pd.Series) -> pd.Series:
        parts = [texts.iloc[i : i + 1000].tolist() for i in range(0, len(texts), 1000)]
        return pd.Series(np.concatenate([forest.scores(statistics(p)) for p in parts]) >= 0.5)

    return docs.where(F.pandas_udf(good, "boolean")("text"))
