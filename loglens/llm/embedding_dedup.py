"""Find near-duplicate vectors by random-hyperplane hashing and exact cosines.

The signs of a vector's products with fixed random directions are its codes, one per table. Equal
vectors are one class. Classes with the same group label and the same code in some table meet in a
bucket, where matrix products give their exact cosines in double precision. A link found in several
tables counts only in the first. Large buckets are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import read_table, settle
from loglens.llm.components import connected_components

LEAST_COSINE = 0.93
# A pair at cosine 0.93 agrees in all 12 bits of a table with probability 0.216, and in one table of
# 32 at least with 0.9996.
TABLES, BITS = 32, 12
# Classes of one side of a block.
BLOCK = 1024


def _codes(vectors: np.ndarray) -> np.ndarray:
    """One BITS-bit code for each table."""
    planes = np.random.default_rng(5).standard_normal((vectors.shape[1], TABLES * BITS))
    signs = (vectors @ planes > 0).reshape(len(vectors), TABLES, BITS)
    return signs @ (1 << np.arange(BITS))


def _classes(rows: DataFrame) -> DataFrame:
    """Usable vectors, normalised to length 1 in double precision, with their codes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, groups = batch.column("vec_id").to_pylist(), batch.column("label").to_pylist()
            out: dict[int, list] = {}
            for i, v in enumerate(batch.column("embedding").to_pylist()):
                v = np.array([np.nan if x is None else x for x in v or []], float)
                if len(v) and np.isfinite(v).all() and v.any():
                    v = v / np.abs(v).max()
                    out.setdefault(len(v), []).append((i, v / np.sqrt(v @ v)))
            for same_length in out.values():
                at, vectors = [i for i, _ in same_length], np.stack([v for _, v in same_length])
                columns = [
                    pa.array([ids[i] for i in at], pa.int64()),
                    pa.array([groups[i] for i in at], pa.int64()),
                    pa.array([v.tobytes() for v in vectors], pa.binary()),
                    pa.array([c.astype(np.int32).tolist() for c in _codes(vectors)], pa.list_(pa.int32())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "vector", "codes"])

    chosen = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    usable = chosen.where("vec_id is not null and label is not null and embedding is not null")
    return usable.mapInArrow(build, "vec_id long, label long, vector binary, codes array<int>")


def _block_links(left: pd.DataFrame, right: pd.DataFrame, table: int, least: float) -> pd.DataFrame:
    """Per class of a block: links first found in this table, and the smallest class it is joined to."""
    same = left is right
    a, b = (np.frombuffer(b"".join(side["vector"]), float).reshape(len(side), -1) for side in (left, right))
    near = a @ b.T >= least
    if same:
        np.fill_diagonal(near, False)
    i, j = np.nonzero(near)
    codes_a, codes_b = np.stack(left["codes"]), np.stack(right["codes"])
    fresh = np.ones(len(i), bool)
    for earlier in range(table):
        fresh &= codes_a[i, earlier] != codes_b[j, earlier]
    ids_a, ids_b = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
    low_a, low_b = ids_a.copy(), ids_b.copy()
    while len(i):  # spread the smallest id along the links
        before = low_a.sum() + low_b.sum()
        np.minimum.at(low_a, i, low_b[j])
        if same:
            low_b = low_a
        else:
            np.minimum.at(low_b, j, low_a[i])
        if low_a.sum() + low_b.sum() == before:
            break
    i, j = i[fresh], j[fresh]
    sides = [(ids_a, low_a, np.bincount(i, right["copies"].to_numpy()[j], len(left)))]
    if not same:
        sides.append((ids_b, low_b, np.bincount(j, left["copies"].to_numpy()[i], len(right))))
    out = pd.concat([pd.DataFrame({"vec_id": v, "root": r, "links": n.astype("int64")}) for v, r, n in sides])
    return out[(out["links"] > 0) | (out["root"] != out["vec_id"])]


def _bucket_links(classes: DataFrame, least: float) -> DataFrame:
    """(vec_id, root, links) from every bucket of every table."""
    placed = classes.select(
        "vec_id", "label", F.octet_length("vector").alias("width"), F.posexplode("codes").alias("table", "code")
    )
    key = ["label", "width", "table", "code"]
    sizes = placed.groupBy(*key).agg(F.count("*").alias("members")).where("members > 1")
    n_parts = F.ceil(F.col("members") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("vec_id"), n_parts).cast("int")
    placed = placed.join(sizes, key).withColumn("n_parts", n_parts).withColumn("part", part)
    # Every part meets every part of its bucket, itself included, in one block.
    other = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    placed = placed.withColumn("other", other)
    placed = placed.select(
        "vec_id",
        "table",
        "part",
        F.xxhash64(*key).alias("bucket"),
        F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"),
    )
    members = placed.join(classes.select("vec_id", "vector", "codes", "copies"), "vec_id")
    block = ["bucket", "low", "high"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rest[block].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            if len(cuts):
                yield from linked(rest.iloc[: cuts[-1]], np.concatenate([[0], cuts]))
                rest = rest.iloc[cuts[-1] :]
        if rest is not None and len(rest):
            yield from linked(rest, np.array([0, len(rest)]))

    def linked(rows: pd.DataFrame, cuts: np.ndarray) -> Iterator[pd.DataFrame]:
        for first, end in zip(cuts[:-1], cuts[1:]):
            group = rows.iloc[first:end]
            table, low, high = (int(group[c].iloc[0]) for c in ("table", "low", "high"))
            left = group if low == high else group[group["part"] == low]
            right = left if low == high else group[group["part"] == high]
            if len(left) and len(right):
                yield _block_links(left, right, table, least)

    dealt = members.repartition(*block).sortWithinPartitions(*block)
    return dealt.mapInPandas(link, "vec_id long, root long, links long")


def near_duplicate_vectors(rows: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links and components of vectors with cosines of at least ``least_cosine`` within their label.

    ``rows`` needs a unique vec_id, embedding (numbers) and label. Returns one row per vector:
    vec_id, n_links (vectors linked directly), component_id (smallest vec_id reachable) and kept
    (vec_id = component_id). Vectors that are null, empty, zero or hold null or non-finite numbers,
    and those without a label, have no links. Vectors of different lengths are never linked. An
    empty table gives an empty result.
    """
    usable = settle(_classes(rows))
    of_class = ["label", "vector"]
    classes = usable.groupBy(*of_class).agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("codes").alias("codes")
    )
    classes = settle(classes)
    found = settle(_bucket_links(classes, least_cosine).groupBy("vec_id", "root").agg(F.sum("links").alias("links")))
    roots = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = classes.join(links, "vec_id", "left").join(roots, F.col("vec_id") == F.col("node"), "left")
    classes = classes.select(
        *of_class,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
    )
    linked = usable.select("vec_id", *of_class).join(classes, of_class).drop(*of_class)
    out = rows.select(F.col("vec_id").cast("long").alias("vec_id")).join(linked, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    kept = F.coalesce(component == F.col("vec_id"), F.lit(True))
    n_links = F.coalesce("n_links", F.lit(0)).cast("long")
    return out.select("vec_id", n_links.alias("n_links"), component.alias("component_id"), kept.alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
