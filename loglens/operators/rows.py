"""Keeping rows by a condition computed from expensive expressions.

A ``where`` on a derived column is pushed by the optimizer below the projection that computes
it, with the expression inlined: a JSON parse then runs twice per row, and below a
redistribution it runs in the few scan tasks instead of the spread ones. Selecting rows with
a one-or-zero element ``explode`` instead leaves no filter to push: the expressions are
evaluated once, where the projection stands, and rows are dropped after them. (The exploded
value is an expression, not a bare column, so no non-empty filter is inferred from it either.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` for which ``condition`` is true, without a pushable filter."""
    cols = df.columns
    kept = F.array_compact(F.array(F.when(condition, F.struct(*[F.col(c) for c in cols]))))
    return df.select(F.explode(kept).alias("_row")).select(*[F.col(f"_row.`{c}`").alias(c) for c in cols])
