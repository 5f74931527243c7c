"""The trie of all beginnings that conversations share, built by peeling turns off their ends.

1. A conversation becomes a path: a digest for each of its turns. Equal paths are counted once, with a
   digest of the conversations that have them.
2. Paths are sorted over the cluster, so that the members of a node lie side by side. Each task starts at
   its deepest level and goes up: it strips the last turn of every node, merges what is equal then, adds
   the paths that end at this level, and sums up what is below.
3. Nodes on a task's first and last path may go on in its neighbours. Each task hands on what it has of
   them, two paths at most, and one task peels these paths in the same way to complete the nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import join_dealt, settle, word_count

TURN_BYTES = 16  # of a path, for each turn
NOBODY = hashlib.sha256(b"").hexdigest()
_NONE = np.iinfo(np.int64).max

_PORTION = "depth:long,members:long,least:long,children:long,leaves:long,saved:long,ends:string"
_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)
_NODE_COLUMNS = [column.split()[0] for column in _NODES.split(", ")]
# What a task returns: nodes, where ``edge`` names the path of an open parent; paths with their open nodes;
# and, once these are complete, for each edge and depth the conv_id of the node there (with ``became``).
_PEELED = f"{_NODES}, edge long, became boolean, path binary, words array<int>, portions array<struct<{_PORTION}>>"


def gather_turns(rows: DataFrame, *group: str) -> DataFrame:
    """One row per conversation: conv_id and turns, an array of (role, text) in the order of ``turn``.

    ``rows`` has one row per turn: conv_id, turn, role and text. A null turn comes first, a null role or
    text becomes empty, and of equal turn numbers the smaller role and text comes first. Columns named in
    ``group`` must be equal within a conversation and are kept.
    """
    part = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    held = rows.groupBy(*group, "conv_id").agg(F.sort_array(F.collect_list(part)).alias("turns"))
    return held.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, words): a digest and the number of words of every turn."""

    def digest(turn: Column) -> Column:
        role, text = turn["role"], turn["text"]
        return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))

    path = F.unhex(F.array_join(F.transform("turns", digest), ""))
    words = F.transform("turns", lambda t: word_count(t["text"]).cast("int"))
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), path.alias("path"), words.alias("words"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """(path, words, least, members, ends): each path once, with its smallest conv_id and their number.

    ``ends`` is the SHA-256 of the conv_ids in ascending order, joined by commas. The ids of a path that
    very many conversations share are sorted and written out by many tasks, and only hashed in one.
    """

    def write_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first, rows = batch.column("conv_id").to_pylist(), 0, []
            for _, same in groupby(batch.column("path").to_pylist()):
                end = first + sum(1 for _ in same)
                rows.append((first, end - first, ",".join(map(str, ids[first:end]))))
                first = end
            if rows:
                at, members, text = zip(*rows)
                kept = batch.take(pa.array(at))
                columns = [*kept.columns, pa.array(members, pa.int64()), pa.array(text)]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept.schema.names, "members", "ids"])

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = held = None
        schema = pa.schema({"path": pa.binary(), "words": pa.list_(pa.int32()), "least": pa.int64(), "members": pa.int64(), "ends": pa.string()})

        def finish() -> dict:
            return held | {"ends": held["ends"].hexdigest()}

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if held is None or row["path"] != path:
                    if held is not None:
                        out.append(finish())
                    path = row["path"]
                    held = {"path": path, "words": row["words"], "least": row["conv_id"], "members": 0, "ends": hashlib.sha256()}
                else:
                    held["ends"].update(b",")
                held["ends"].update(row["ids"].encode())
                held["members"] += row["members"]
            yield pa.RecordBatch.from_pylist(out, schema)
        if held is not None:
            yield pa.RecordBatch.from_pylist([finish()], schema)

    columns = "conv_id long, path binary, words array<int>"
    order = ["path", "conv_id"]
    written = paths.repartitionByRange(*order).sortWithinPartitions(*order)
    written = written.mapInArrow(write_ids, f"{columns}, members long, ids string")
    written = written.repartition("path").sortWithinPartitions(*order)
    return written.mapInArrow(hash_ids, "path binary, words array<int>, least long, members long, ends string")


class Portions(NamedTuple):
    """What is known of nodes: the path each is on, its depth, and sums over members seen so far."""

    at: np.ndarray
    depth: np.ndarray
    members: np.ndarray
    least: np.ndarray
    children: np.ndarray
    leaves: np.ndarray
    saved: np.ndarray
    ends: np.ndarray  # place in a list of digests, or -1


def shared_turns(paths: list[bytes]) -> np.ndarray:
    """How many turns each path has in common with the one before; -1 for the first."""
    shared = np.full(len(paths), -1)
    for i in range(1, len(paths)):
        a, b, k = paths[i - 1], paths[i], 0
        while k < len(a) and a[k : k + TURN_BYTES] == b[k : k + TURN_BYTES]:
            k += TURN_BYTES
        shared[i] = k // TURN_BYTES
    return shared


def peel(paths: list[bytes], words: list[np.ndarray], given: Portions, open_ends: bool) -> Iterator[dict[str, np.ndarray]]:
    """Nodes of sorted paths, level by level from the deepest.

    Each level has its nodes and, in ``parent``, the place of each node's parent in the next level given.
    With ``open_ends``, nodes on the first and the last path are open: their sums leave out open children.
    """
    shared, last = shared_turns(paths), len(paths) - 1
    by_depth = np.argsort(given.depth, kind="stable")
    depths = given.depth[by_depth]
    below: dict[str, np.ndarray] | None = None
    for depth in range(int(depths[-1]), -1, -1):
        own = by_depth[slice(*np.searchsorted(depths, [depth, depth + 1]))]
        at, is_open = given.at[own], np.isin(given.at[own], [0, last]) & open_ends
        sums = [c[own] for c in given[2:]]
        if below is not None:  # strip the last turn of what is left from the level below
            closed = ~below["open"]
            handed = (
                np.where(closed, below["members"], 0),
                np.where(closed, below["least"], _NONE),
                closed.astype(np.int64),
                np.where(closed, below["leaves"], 0),
                np.where(closed, below["saved"], 0),
                np.full(len(closed), -1),
            )
            at, is_open = np.concatenate([below["at"], at]), np.concatenate([below["open"], is_open])
            sums = [np.concatenate(pair) for pair in zip(handed, sums)]
        order = np.argsort(at, kind="stable")
        place = at[order]
        start = shared[place] < depth
        start[1:] &= place[1:] != place[:-1]
        first = np.flatnonzero(start)
        merge = (np.add, np.minimum, np.add, np.add, np.add, np.maximum)
        names = ("members", "least", "children", "leaves", "saved", "ends")
        level = {name: how.reduceat(c[order], first) for name, how, c in zip(names, merge, sums)}
        level |= {"at": place[first], "open": np.logical_or.reduceat(is_open[order], first)}
        closed = ~level["open"]
        level["leaves"] += closed & (level["children"] == 0)
        if depth:
            own_words = np.array([words[i][depth - 1] for i in level["at"].tolist()], np.int64)
            level["saved"] += np.where(closed, (level["members"] - 1) * own_words, 0)
        level["depth"] = np.full(len(first), depth)
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(start) - 1
        if below is not None:
            yield below | {"parent": group[: len(below["at"])]}
        level["own"], level["own_group"] = own, group[len(group) - len(own) :]
        below = level
    yield below | {"parent": np.zeros(len(below["at"]), np.int64)}


def _columns(**columns: object) -> pa.RecordBatch:
    """Rows of _PEELED with the given columns and nulls in all others."""
    part = [pa.field(f.split(":")[0], pa.string() if f.endswith("string") else pa.int64()) for f in _PORTION.split(",")]
    types = {name: pa.string() if name == "ends_sha256" else pa.int64() for name in _NODE_COLUMNS}
    types |= {"edge": pa.int64(), "became": pa.bool_(), "path": pa.binary(), "words": pa.list_(pa.int32())}
    types["portions"] = pa.list_(pa.struct(part))
    size = len(next(iter(columns.values())))
    arrays = [pa.array(columns[n], t) if n in columns else pa.nulls(size, t) for n, t in types.items()]
    return pa.RecordBatch.from_arrays(arrays, names=list(types))


def _peel_paths(table: pa.Table, open_ends: bool, edge: int) -> Iterator[pa.RecordBatch]:
    """Peel the paths of one task; its first open path is called ``edge``, its last one ``edge`` + 1."""
    paths, words = table.column("path").to_pylist(), [np.asarray(w.values) for w in table.column("words")]
    held = table.column("portions").combine_chunks()
    owner = np.repeat(np.arange(len(paths)), np.diff(held.offsets.to_numpy()))
    depth, *sums, ends = held.flatten().flatten()
    known = np.where(ends.is_valid(), np.arange(len(ends)), -1)
    given = Portions(owner, depth.to_numpy(), *(c.to_numpy() for c in sums), known)
    digests = np.array([*ends.to_pylist(), None], object)  # place -1 has none
    edges, open_nodes = table.column("edge").to_numpy(), ([], [])
    levels = peel(paths, words, given, open_ends)
    level = next(levels)
    while level is not None:
        above = next(levels, None)
        closed, ends_here = ~level["open"], digests[level["ends"]]
        if closed.any():
            links = {}
            if above is not None:
                parent = level["parent"][closed]
                unknown = above["open"][parent]
                links["parent_conv_id"] = pa.array(above["least"][parent], mask=unknown)
                links["edge"] = pa.array(edge + (above["at"][parent] > 0), mask=~unknown)
            yield _columns(
                conv_id=level["least"][closed],
                depth=level["depth"][closed],
                n_convs=level["members"][closed],
                n_children=level["children"][closed],
                n_leaves=level["leaves"][closed],
                saved_tokens=level["saved"][closed],
                ends_sha256=[digest or NOBODY for digest in ends_here[closed]],
                **links,
            )
        for i in np.flatnonzero(level["open"]).tolist():
            own = {name: int(level[name][i]) for name in ("depth", "members", "least", "children", "leaves", "saved")}
            open_nodes[int(level["at"][i] > 0)].append(own | {"ends": ends_here[i]})
        if not open_ends and len(level["own"]):
            of = level["own_group"]
            became = np.ones(len(of), bool)
            yield _columns(conv_id=level["least"][of], depth=level["depth"][of], edge=edges[owner[level["own"]]], became=became)
        level = above
    for side, portions in enumerate(open_nodes):
        if portions:
            yield _columns(path=[paths[-side]], words=[words[-side]], portions=[portions], edge=[edge + side])


def _peeled(paths: DataFrame, open_ends: bool) -> DataFrame:
    """Peel the paths of every task; rows as in _PEELED."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if held:
            table = pa.Table.from_batches(held).sort_by("path").combine_chunks()
            yield from _peel_paths(table, open_ends, 2 * TaskContext.get().partitionId())

    return settle(paths.mapInArrow(build, _PEELED))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, down from the root without turns, as one row.

    ``conversations`` has a unique conv_id and turns, an array of (role, text), as from gather_turns. A
    node is named by depth, its number of turns, and conv_id, the smallest of the conversations that
    start with it. Further columns:

    - parent_conv_id: conv_id of the node one turn shorter; null for the root
    - n_convs, n_children, n_leaves: conversations that start with it, nodes one turn longer, and nodes
      without children from here on down, itself included
    - saved_tokens: words that need not be processed again if shared beginnings are processed once, from
      here on down
    - ends_sha256: digest of the conv_ids, ascending and joined by commas, that end here

    A conversation without turns counts for the root alone. An empty table gives no rows.
    """
    paths = distinct_paths(settle(conversation_paths(conversations)))
    zero = F.lit(0).cast("long")
    first = [F.size("words").cast("long"), F.col("members"), F.col("least"), zero, zero, zero, F.col("ends")]
    portion = F.struct(*(c.alias(part.split(":")[0]) for c, part in zip(first, _PORTION.split(","))))
    paths = settle(paths.select("path", "words", F.array(portion).alias("portions"), zero.alias("edge")))
    peeled = _peeled(paths.repartitionByRange("path"), open_ends=True)
    # Two paths of each task at most: their number does not depend on the number of conversations.
    edges = peeled.where("path is not null").select("path", "words", "portions", "edge")
    top = _peeled(edges.repartition(1), open_ends=False)
    nodes = peeled.where("path is null")
    became = top.where("became").select("edge", F.col("depth").alias("_above"), F.col("conv_id").alias("_least"))
    below = nodes.where("edge is not null").withColumn("_above", F.col("depth") - 1)
    below = join_dealt(below, became, ["edge", "_above"], "conv_id").withColumn("parent_conv_id", F.col("_least"))
    whole = nodes.where("edge is null").union(top.where("became is null"))
    return whole.select(*_NODE_COLUMNS).union(below.select(*_NODE_COLUMNS))
