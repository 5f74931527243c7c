"""Required-field checks that produce one error message per missing field."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.text import blank


def required_errors(fields: Sequence[tuple[Column, str]]) -> Column:
    """Array of the messages of every null or empty field, in the order given."""
    return F.array_compact(F.array(*[F.when(blank(c), F.lit(msg)) for c, msg in fields]))


def null_column_names(columns: Sequence[str]) -> Column:
    """Array of the names of the columns that are null, in the order given."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
