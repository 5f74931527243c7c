"""Featurised splits stored as one Parquet table partitioned by split number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_splits(df: DataFrame, root: str, split_col: str = "split") -> None:
    """Write all splits in one pass, one folder per split; refuses to overwrite."""
    df.write.mode("errorifexists").partitionBy(split_col).parquet(root)


def read_split(spark: SparkSession, root: str, split: int, split_col: str = "split") -> DataFrame:
    """Rows of one split; the partition filter prunes the other folders."""
    return spark.read.parquet(root).where(F.col(split_col) == F.lit(split))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)
