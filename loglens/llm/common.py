"""Helpers shared by the operators: table access, reliable cuts of lineage, word patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import shared_dir, table_path

# ASCII white space and its complement, as the operators split words.
SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"
# Parts that the rows of one key are dealt out to in joins.
DEALS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(data_dir, name))


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the stored rows.

    Cuts the lineage, fixes the rows for every later pass, and survives lost executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_dealt(left: DataFrame, right: DataFrame, keys: list[str], by: str, how: str = "inner") -> DataFrame:
    """Join with ``right``, one row a key, where a single key may hold a large part of ``left``.

    The rows of a key are dealt out by the column ``by``, and its row of ``right`` goes to each deal.
    """
    dealt = left.withColumn("_deal", F.pmod(F.xxhash64(by), F.lit(DEALS)).cast("int"))
    each = right.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))))
    return dealt.join(each, [*keys, "_deal"], how).drop("_deal")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
