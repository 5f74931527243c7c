"""Pack whole documents into as few fixed-size training sequences as local search finds.

Only documents longer than a sequence are cut. Pieces are dealt into blocks of bounded size. Each block
is packed by best fit, longest piece first; then its underfull sequences trade pieces: a fuller one takes
a piece from an emptier one, or swaps one for one, two for one or one for two, so that the sum of squared
fills grows until the emptiest sequences are gone. What stays underfull is dealt into new, fewer blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from loglens.llm.common import read_table, settle
from loglens.llm.tokens import token_ids, vocabulary_path

SEQUENCE = 2048
# Pieces that one task packs together, on average.
BLOCK = 20_000
# Sequences with more room than this share of their size are packed again with those of other blocks.
SPARE = 1 / 64
# A search, or a further round of blocks, goes on while it removes this share at least of what is underfull.
WORTHWHILE = 1 / 200


def whole_pieces(docs: DataFrame, tokenizer_path: str, sequence: int = SEQUENCE) -> DataFrame:
    """Documents as token ids: doc_id, piece, start, length, ids (32-bit).

    Each document ends with an end id; a null or empty text has nothing else. A document over
    ``sequence`` tokens is cut into full pieces behind a first one that may be shorter.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 500):
                batch = whole.slice(first, 500)
                rows: list[tuple] = []
                texts = batch.column("text").to_pylist()
                for doc, ids in zip(batch.column("doc_id").to_pylist(), token_ids(texts, tokenizer_path)):
                    cuts = [0, *range(len(ids) % sequence or sequence, len(ids), sequence), len(ids)]
                    for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc, piece, start, end - start, ids[start:end].tobytes()))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(build, schema)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of piece numbers: each piece, longest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while a bin has r tokens of room
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[piece]
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[own].append(piece)
        else:
            room, own = size, len(bins)
            bins.append([piece])
        with_room[room - length].append(own)
        rooms |= 1 << (room - length)
    return bins


def best_exchange(own: np.ndarray, stock: np.ndarray, room: int) -> tuple[int, list[int], list[int]]:
    """The exchange that fills most of ``room``: its gain, the lengths given and those taken.

    ``own`` holds the bin's lengths, ``stock`` the number of pieces of each length elsewhere.
    """
    at = np.arange(len(stock))
    longest = np.maximum.accumulate(np.where(stock > 0, at, 0))  # in stock, up to each length
    lengths, counts = np.unique(own, return_counts=True)
    low, high = np.triu_indices(len(lengths))
    pairs = (low < high) | (counts[low] > 1)
    low, high = lengths[low[pairs]], lengths[high[pairs]]
    # Nothing, one piece or two pieces are given for one.
    given = np.concatenate([[0], lengths, low + high])
    gains = longest[given + room] - given
    best = int(gains.argmax())
    gain, taken = int(gains[best]), [int(longest[given[best] + room])]
    if best <= len(lengths):
        gives = [int(given[best])] if best else []
    else:
        gives = [int(side[best - len(lengths) - 1]) for side in (low, high)]
    if gain < room:  # nothing or one piece is given for two
        first = np.flatnonzero(stock)
        for give in given[: len(lengths) + 1].tolist():
            one = first[first < give + room]
            two = longest[give + room - one]
            twice = (one == two) & (stock[one] < 2)
            total = np.where(twice | (two == 0), 0, one + two) - give
            if len(total) and total.max() > gain:
                k = int(total.argmax())
                gain, taken, gives = int(total[k]), [int(one[k]), int(two[k])], [give] if give else []
    return gain, gives, taken


def refill(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Let each bin, fullest first, trade pieces with emptier ones until it is full or no trade helps."""
    fills = [sum(lengths[p] for p in b) for b in bins]
    order = sorted(range(len(bins)), key=fills.__getitem__, reverse=True)
    stock = np.zeros(size + 1, np.int64)
    pieces: dict[int, dict[int, int]] = {}  # by length: piece and its bin, those of the emptiest last
    for b in order:
        for p in bins[b]:
            pieces.setdefault(lengths[p], {})[p] = b
            stock[lengths[p]] += 1
    contents = [set(b) for b in bins]
    for b in order:
        for p in contents[b]:
            del pieces[lengths[p]][p]
            stock[lengths[p]] -= 1
        while fills[b] < size and contents[b]:
            own = np.array([lengths[p] for p in contents[b]])
            gain, gives, takes = best_exchange(own, stock, size - fills[b])
            if gain <= 0:
                break
            given = [next(p for p in contents[b] if lengths[p] == length) for length in gives[:1]]
            given += [next(p for p in contents[b] if lengths[p] == length and p not in given) for length in gives[1:]]
            taken = [pieces[length].popitem() for length in takes]
            for p, other in taken:
                stock[lengths[p]] -= 1
                contents[other].remove(p)
                fills[other] -= lengths[p]
            # The emptiest bin that gave a piece gets back what is given.
            other = min((o for _, o in taken), key=fills.__getitem__)
            fits = fills[other] + sum(gives) <= size
            for p, home in [(p, other) for p in given] if fits else taken:
                contents[home].add(p)
                fills[home] += lengths[p]
                pieces.setdefault(lengths[p], {})[p] = home
                stock[lengths[p]] += 1
            if not fits:
                break
            contents[b] = contents[b].difference(given).union(p for p, _ in taken)
            fills[b] += gain
    return [sorted(c) for c in contents if c]


def fill_bins(lengths: list[int], size: int) -> list[list[int]]:
    """Best fit, then trades between underfull bins while they empty enough of them."""
    bins = best_fit(lengths, size)
    least = -(-sum(lengths) // size)
    while len(bins) > least:
        full = [b for b in bins if sum(lengths[p] for p in b) == size]
        under = [b for b in bins if sum(lengths[p] for p in b) < size]
        after = refill(under, lengths, size)
        bins = full + after
        if len(under) - len(after) < max(1, WORTHWHILE * len(under)):
            break
    return bins


def pack_whole(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Place pieces, by their column ``length`` (1 to ``sequence``), into sequences.

    Adds sequence_id, any number, and offset, the tokens before the piece in its sequence. Other columns
    pass through, repeated rows are pieces of their own, and an empty table gives an empty result.
    """
    columns = pieces.columns
    rows = settle(pieces).withColumn("_row", F.monotonically_increasing_id())
    full = F.col("length") >= sequence
    done = rows.where(full).select(*columns, F.col("_row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    under = rows.where(~full)
    schema = StructType(under.schema.fields).add("sequence_id", LongType()).add("offset", LongType()).add("_room", LongType())

    def pack_block(table: pa.Table) -> pa.Table:
        table = table.drop_columns("_block").sort_by("_row")
        lengths, ids = table.column("length").to_pylist(), table.column("_row").to_numpy()
        sequence_id, offset, room = np.zeros((3, len(ids)), np.int64)
        for held in fill_bins(lengths, sequence):
            size = np.array([lengths[p] for p in held])
            sequence_id[held], offset[held], room[held] = ids[held].min(), size.cumsum() - size, sequence - size.sum()
        for name, values in (("sequence_id", sequence_id), ("offset", offset), ("_room", room)):
            table = table.append_column(name, pa.array(values))
        return table

    count, turn = under.count(), 0
    while count:
        blocks, turn = -(-count // BLOCK), turn + 1
        block = F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(blocks))
        packed = settle(under.withColumn("_block", block).groupBy("_block").applyInArrow(pack_block, schema))
        again = F.col("_room") > SPARE * sequence
        left = packed.where(again).count() if blocks > 1 else 0
        if count - left < WORTHWHILE * count:
            left = 0
        done = done.union((packed.where(~again) if left else packed).select(*columns, "sequence_id", "offset"))
        under, count = packed.where(again).select(*columns, "_row"), left
    return done


def packed_whole_documents(docs: DataFrame, tokenizer_dir: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Where every piece of ``docs`` goes, with a checksum of its ids in place of the ids.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    pieces = whole_pieces(docs, vocabulary_path(tokenizer_dir), sequence)
    return pack_whole(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), sequence)


def pack_documents_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document, whole where it fits, into sequences of 2048 tokens."""
    return packed_whole_documents(read_table(spark, data_dir, "documents"))
