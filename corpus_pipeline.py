"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before it kept. All
but the last return the columns of ``documents``. Between stages the rows are stored as Parquet in the
cluster's shared folder, so that a lost executor costs no more than its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import read_table
from loglens.llm.line_dedup import drop_repeated_lines
from loglens.llm.minhash_dedup import near_duplicates
from loglens.llm.mixing import mixed_documents
from loglens.llm.packing import packed_documents
from loglens.llm.quality import good_documents
from loglens.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the table ``labels``."""
    return good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that ten documents or more share from all but the first; the documents stay."""
    kept = drop_repeated_lines(docs, keep_first=True).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target sizes; a document may be taken twice or not at all."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place every token in a training sequence."""
    return packed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("shared lines", drop_shared_lines),
    ("near-duplicates", keep_one_of_each),
    ("mix", mix_by_weight),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return what the last one stored."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
