"""Cut marked byte runs out of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs that the given runs cover; runs that touch are joined."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], start[1:] > reach[:-1]])
    return start[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def cut_runs(docs: DataFrame, runs: DataFrame, least: int = 1) -> DataFrame:
    """Remove the marked bytes of every text.

    ``docs`` has doc_id, text and text_id; ``runs`` has text_id, start and end (bytes of the UTF-8
    text, end exclusive) and may overlap. Merged runs shorter than ``least`` bytes stay. Returns
    doc_id, n_bytes, n_removed, n_spans (merged runs removed) and kept, the remaining bytes.
    """
    runs = runs.groupBy("text_id").agg(F.collect_set(F.struct("start", "end")).alias("runs"))
    runs = runs.select("text_id", F.col("runs.start").alias("starts"), F.col("runs.end").alias("ends"))
    marked = docs.join(runs, "text_id", "left").select("doc_id", "text", "starts", "ends")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 1000):
                batch = whole.slice(first, 1000)
                out = []
                columns = (batch.column(name) for name in ("text", "starts", "ends"))
                for text, starts, ends in zip(*columns):
                    raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                    if not starts.is_valid:
                        out.append((len(raw), 0, 0, raw))
                        continue
                    a, b = merged(*(x.values.to_numpy().astype(np.int64) for x in (starts, ends)))
                    a, b = a[b - a >= least], b[b - a >= least]
                    edges = zip([0, *b.tolist()], [*a.tolist(), len(raw)])
                    out.append((len(raw), int((b - a).sum()), len(a), b"".join(raw[i:j] for i, j in edges)))
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)

    marked = marked.withColumn("doc_id", F.col("doc_id").cast("long"))
    return marked.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
