"""Pack tokenized documents into training sequences with little padding.

Documents are cut into full sequences and one shorter piece. The shorter pieces are a cutting-stock
problem on their length histogram, whose size is fixed: a linear program over packing patterns,
solved by column generation, where a knapsack recursion finds the next pattern worth having. Rounded
patterns become ranges of piece ranks, so that Spark assigns every piece by its rank alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.common import read_table, settle
from loglens.llm.tokens import token_ids, vocabulary_path
from loglens.operators.ordering import number_rows

SEQUENCE = 1024
# Pieces are planned by length in steps of so many tokens, rounded up.
STEP = 8
# Column generation stops when no plan could need fewer sequences by more than this share.
TOLERANCE = 0.01


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of at most ``sequence`` tokens: doc_id, start, length, ids (32-bit), doc_tokens.

    Each document ends with the id END_ID. Null texts count as empty.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 500):
                batch = whole.slice(first, 500)
                rows: list[tuple] = []
                texts = batch.column("text").to_pylist()
                for doc, ids in zip(batch.column("doc_id").to_pylist(), token_ids(texts, tokenizer_path)):
                    held, total = ids.tobytes(), len(ids)
                    for start in range(0, total, sequence):
                        piece = held[4 * start : 4 * (start + sequence)]
                        rows.append((doc, start, len(piece) // 4, piece, total))
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids", "doc_tokens"])

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(build, schema)


def best_pattern(values: np.ndarray, widths: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of widths that fits into ``room``, as counts (unbounded knapsack)."""
    worth, last = np.zeros(room + 1), np.full(room + 1, -1)
    for at in range(1, room + 1):
        fits = np.searchsorted(widths, at, side="right")
        worth[at] = worth[at - 1]
        if fits:
            total = worth[at - widths[:fits]] + values[:fits]
            best = int(total.argmax())
            if total[best] > worth[at]:
                worth[at], last[at] = total[best], best
    counts, at = np.zeros(len(widths)), room
    while at > 0:
        if last[at] < 0:
            at -= 1
        else:
            counts[last[at]] += 1
            at -= widths[last[at]]
    return worth[room], counts


def packing_patterns(widths: np.ndarray, needs: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns (counts by width) and how often to use each, covering the needs exactly.

    Solves the linear program by the revised simplex method with generated columns, rounds down, and
    fills the few pieces left over largest first.
    """
    order = np.argsort(widths)
    widths, needs = widths[order], needs[order].astype(float)
    fit = room // widths
    patterns, inverse, use = np.diag(fit.astype(float)), np.diag(1.0 / fit), needs / fit
    bound = 0.0
    while True:
        worth, column = best_pattern(inverse.sum(axis=0), widths, room)
        # No plan needs fewer sequences than the bound, the best one that any prices so far have given.
        bound = max(bound, use.sum() / worth)
        if use.sum() <= bound * (1 + TOLERANCE):
            break
        change = inverse @ column
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        use = np.maximum(use - step * change, 0)
        use[out] = step
        patterns[:, out] = column
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    left, found = needs.astype(int), []
    for column, times in zip(patterns.T.astype(int), np.floor(use + 1e-6).astype(int)):
        used = column > 0
        times = min(int(times), *(left[used] // column[used]).tolist())
        if times > 0:
            found.append((column, times))
            left = left - times * column
    while left.any():
        column, free = np.zeros(len(widths), int), room
        for i in range(len(widths) - 1, -1, -1):
            column[i] = min(left[i], free // widths[i])
            free -= column[i] * widths[i]
        times = int((left[column > 0] // column[column > 0]).min())
        found.append((column, times))
        left = left - times * column
    back = np.argsort(order)
    return [(column[back], times) for column, times in found]


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Place pieces (with doc_id, start and length up to ``sequence``) into sequences.

    Adds sequence_id and offset, the tokens before the piece in its sequence. Other columns pass
    through. An empty table gives an empty result.
    """
    pieces = settle(pieces)  # numbering reads them twice
    width = F.ceil(F.col("length") / STEP).cast("int")
    ranked = settle(number_rows(pieces.withColumn("_width", width), [F.col("doc_id"), F.col("start")], ["_width"], "_rank"))
    counts = {r["_width"]: r["count"] for r in ranked.groupBy("_width").count().collect()}
    widths = np.array(sorted(counts), int)
    found = packing_patterns(widths, np.array([counts[w] for w in widths], int), sequence // STEP) if counts else []
    ranges: dict[int, list[tuple]] = {int(w): [] for w in widths}
    taken, first_sequence = dict.fromkeys(ranges, 0), 0
    for column, times in found:
        for w, each in zip(widths.tolist(), column.tolist()):
            if each:
                ranges[w].append((taken[w], taken[w] + each * times, each, first_sequence))
                taken[w] += each * times
        first_sequence += times
    one = "struct<first:long,end:long,each:long,sequence:long>"
    plan = pieces.sparkSession.createDataFrame(list(ranges.items()), f"_width int, _ranges array<{one}>")
    placed = ranked.join(F.broadcast(plan), "_width")
    own = F.get(F.filter("_ranges", lambda r: (r["first"] <= F.col("_rank")) & (F.col("_rank") < r["end"])), F.lit(0))
    placed = placed.withColumn("_own", own)
    sequence_id = F.col("_own.sequence") + F.floor((F.col("_rank") - F.col("_own.first")) / F.col("_own.each"))
    placed = placed.withColumn("sequence_id", sequence_id.cast("long"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("_width"), "_rank")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")
    return placed.withColumn("offset", offset).select(*pieces.columns, "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of ``docs`` goes: one row per piece, with a checksum of its ids.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    pieces = token_pieces(docs, vocabulary_path(tokenizer_dir)).withColumn("ids_crc32", F.crc32("ids"))
    placed = pack(pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 1024 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"))
