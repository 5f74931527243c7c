"""Readers for the Parquet tables the jobs consume, with projection left to Catalyst."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_census_csv(spark: SparkSession, path: str, sep: str = ",", infer_types: bool = True) -> DataFrame:
    """A labelled table from a header CSV file, types inferred and values kept untrimmed.

    Without ``infer_types`` every column is text as written, and the file is not read once more for its types.

    With ``", "`` separators every value after the first keeps its leading space; padded whole
    numbers then infer as doubles. Header names with hyphens are kept as written.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", infer_types)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least the cluster's default parallelism before heavy per-row work.

    A table stored as few large row groups scans as few tasks, and per-row parsing then runs
    on a handful of cores. When the scan yields fewer partitions than the cluster can run at
    once, rows are redistributed round-robin; a large table, which already scans as many
    partitions, is left alone (no extra shuffle).
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name``, spread over the cluster when it scans as too few partitions."""
    return spread(read_table(spark, data_dir, name))
