"""Quality reports over a scored table: matches, confusion counts, per-class and weighted F1.

Every report starts from one grouped count per (true class, predicted class), which has at most
classes x classes rows; the rest is arithmetic on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.features import LABEL_INDEX
from loglens.operators.training import PREDICTION


def match_report(scored: DataFrame, label_col: str = LABEL_INDEX, pred_col: str = PREDICTION) -> DataFrame:
    """matched, total, mismatched and percent matched (null for an empty table)."""
    counts = scored.agg(
        F.count_if(F.col(pred_col) == F.col(label_col)).alias("matched"),
        F.count(F.lit(1)).alias("total"),
    )
    return counts.select(
        "matched",
        "total",
        (F.col("total") - F.col("matched")).alias("mismatched"),
        F.try_divide(F.col("matched") * F.lit(100.0), F.col("total")).alias("percent"),
    )


def confusion_matrix(scored: DataFrame, label_col: str = LABEL_INDEX, pred_col: str = PREDICTION) -> DataFrame:
    """Rows per (true class, predicted class) pair that occurs."""
    return scored.groupBy(
        F.col(label_col).alias("label_index"), F.col(pred_col).alias("prediction")
    ).agg(F.count(F.lit(1)).alias("rows"))


def per_class_metrics(confusion: DataFrame) -> DataFrame:
    """precision, recall, f1, support and predicted count per true class."""
    support = confusion.groupBy("label_index").agg(F.sum("rows").alias("support"))
    predicted = confusion.groupBy(F.col("prediction").alias("label_index")).agg(
        F.sum("rows").alias("predicted")
    )
    hits = confusion.where(F.col("label_index") == F.col("prediction")).select(
        "label_index", F.col("rows").alias("tp")
    )
    joined = (
        support.join(predicted, "label_index", "left")
        .join(hits, "label_index", "left")
        .fillna(0, ["predicted", "tp"])
    )
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.col("tp") / F.col("support")
    out = joined.select(
        "label_index",
        F.col("support").cast("bigint").alias("support"),
        F.col("predicted").cast("bigint").alias("predicted"),
        F.col("tp").cast("bigint").alias("tp"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(0.0)
    return out.withColumn("f1", f1)


def weighted_f1(confusion: DataFrame) -> DataFrame:
    """f1 = sum of per-class F1 weighted by the class's share of rows; error = 1 - f1."""
    per_class = per_class_metrics(confusion)
    total = per_class.agg(
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1")
    )
    return total.select("f1", (F.lit(1.0) - F.col("f1")).alias("error"))


def quality_report(scored: DataFrame, label_col: str = LABEL_INDEX, pred_col: str = PREDICTION) -> DataFrame:
    """rows, matched, mismatched, accuracy_percent, weighted_f1 and error in one row."""
    per_class = per_class_metrics(confusion_matrix(scored, label_col, pred_col))
    totals = per_class.agg(
        F.coalesce(F.sum("support"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("tp"), F.lit(0)).cast("bigint").alias("matched"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    )
    return totals.select(
        "rows",
        "matched",
        (F.col("rows") - F.col("matched")).alias("mismatched"),
        F.try_divide(F.col("matched") * F.lit(100.0), F.col("rows")).alias("accuracy_percent"),
        "weighted_f1",
        (F.lit(1.0) - F.col("weighted_f1")).alias("error"),
    )
