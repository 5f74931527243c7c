"""Deterministic train, validation and test assignment.

A row's split is a function of its id and a seed only: the first 32 bits of
``md5("<seed>:<id>")`` give a uniform fraction, compared with the cumulative weights. It does
not depend on row order, partitioning or repeated rows, needs no shuffle, and any engine with
MD5 can reproduce it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_WEIGHTS = (0.64, 0.16, 0.2)


def unit_fraction(id_col: Column, seed: int) -> Column:
    """A uniform value in [0, 1) derived from the id and the seed."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_number(id_col: Column, weights: Sequence[float] = DEFAULT_WEIGHTS, seed: int = 42) -> Column:
    """Split 1, 2, ... for each id, in proportion to the weights."""
    if not weights or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    total = float(sum(weights))
    u = unit_fraction(id_col, seed)
    bound = 0.0
    expr = F.lit(len(weights))
    for i in range(len(weights) - 1, 0, -1):
        bound = sum(weights[:i]) / total
        expr = F.when(u < F.lit(bound), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def assign_split(
    df: DataFrame,
    id_col: str,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = 42,
    out: str = "split",
) -> DataFrame:
    return df.withColumn(out, split_number(F.col(id_col), weights, seed))


def fold_number(id_col: Column, folds: int, seed: int = 42) -> Column:
    """Cross-validation fold 0..folds-1 of an id, independent of the split assignment."""
    return F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(folds)).cast("int")
