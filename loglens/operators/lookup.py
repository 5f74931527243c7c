"""Joining a large table with a small one, broadcasting only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows of the small side that is shipped to every executor.
BROADCAST_ROW_LIMIT = 200_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "left",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` with ``small``; broadcast ``small`` only when it has at most ``row_limit`` rows.

    Beyond the limit the join is left to the planner, whose adaptive skew handling splits hot
    keys of the big side.
    """
    rows = small.limit(row_limit + 1).count()
    if rows <= row_limit:
        return big.join(F.broadcast(small), list(on), how)
    return big.join(small, list(on), how)
