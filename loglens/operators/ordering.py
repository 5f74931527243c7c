"""Numbering rows in a total order without sending a whole group to one task.

A ``row_number()`` window partitioned by a hot group (one topic holding most of the log, or no
group at all) runs in a single task. Instead the rows are range-partitioned on the group and
order columns, sorted within each partition and tagged with ``monotonically_increasing_id``
(partition index in the upper bits, position in the lower 33 bits). Per (group, partition) the
row count and first tag are aggregated - at most partitions + groups rows - and a running sum
over that small table gives each partition's starting number within its group.

The tagged rows are checkpointed to the shared checkpoint folder first, so the tags are fixed
once and a lost executor cannot renumber rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    group_by: Sequence[str] = (),
    out: str = "row_number",
    start: int = 0,
) -> DataFrame:
    """Add ``out``: 0-based (plus ``start``) position of each row in ``order_by`` within its group.

    ``order_by`` must make the order total (end with a unique column) for stable numbers.
    """
    keys = [F.col(g).asc_nulls_last() for g in group_by] + list(order_by)
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = ordered.withColumn("_tag", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_tag"), 33))
    parts = tagged.groupBy(*group_by, "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_tag").alias("_first")
    )
    earlier = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    # Null-safe on the group columns: a null group is a group of its own.
    parts = parts.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_by)], "_part", "_rows", "_first", "_before"
    )
    cond = tagged["_part"] == parts["_part"]
    for i, g in enumerate(group_by):
        cond = cond & tagged[g].eqNullSafe(parts[f"_g{i}"])
    numbered = tagged.join(parts, cond, "inner").drop(parts["_part"])
    numbered = numbered.drop(*[f"_g{i}" for i in range(len(group_by))])
    return numbered.withColumn(
        out, (F.lit(start) + F.col("_before") + F.col("_tag") - F.col("_first")).cast("bigint")
    ).drop("_tag", "_part", "_rows", "_first", "_before")
