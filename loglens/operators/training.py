"""Boosted-tree training and k-fold cross-validation on featurised rows."""

from __future__ import annotations

import itertools
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.features import LABEL_INDEX, NORMALIZED
from loglens.operators.split import fold_number

PREDICTION = "prediction"


@dataclass(frozen=True)
class GBTParams:
    """Boosted-tree settings; the defaults are the shipped training configuration."""

    max_iter: int = 120
    max_depth: int = 5
    max_bins: int = 83
    step_size: float = 0.21
    min_info_gain: float = 0.0001


def gbt(
    params: GBTParams = GBTParams(),
    features_col: str = NORMALIZED,
    label_col: str = LABEL_INDEX,
    seed: int = 42,
) -> GBTClassifier:
    return GBTClassifier(
        featuresCol=features_col,
        labelCol=label_col,
        predictionCol=PREDICTION,
        maxIter=params.max_iter,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        stepSize=params.step_size,
        minInfoGain=params.min_info_gain,
        seed=seed,
    )


def weighted_f1_evaluator(label_col: str = LABEL_INDEX) -> MulticlassClassificationEvaluator:
    """Per true class F1, weighted by the class's share of rows."""
    return MulticlassClassificationEvaluator(
        labelCol=label_col, predictionCol=PREDICTION, metricName="f1"
    )


def require_binary(train: DataFrame, label_col: str = LABEL_INDEX) -> None:
    """Boosted trees here are binary: refuse a label with more than two classes up front."""
    classes = train.select(label_col).distinct().limit(3).count()
    if classes > 2:
        raise ValueError(f"{label_col} has more than two classes; boosted trees need two")


def fit_gbt(train: DataFrame, params: GBTParams = GBTParams(), seed: int = 42) -> GBTClassificationModel:
    rows = train.select(NORMALIZED, LABEL_INDEX).persist()
    try:
        require_binary(rows)
        return gbt(params, seed=seed).fit(rows)
    finally:
        rows.unpersist()


def grid_points(grid: dict[str, list]) -> list[GBTParams]:
    """The cross product of value lists, in order (the last setting varies fastest)."""
    names = [f for f in asdict(GBTParams()).keys()]
    lists = [grid.get(n, [getattr(GBTParams(), n)]) for n in names]
    return [GBTParams(**dict(zip(names, values))) for values in itertools.product(*lists)]


def cross_validate(
    train: DataFrame,
    points: list[GBTParams],
    folds: int = 3,
    id_col: str = "person_id",
    seed: int = 42,
    parallelism: int | None = None,
) -> CrossValidatorModel:
    """k-fold cross-validation by weighted F1, then a refit of the best point on all rows.

    Folds come from a hash of the row id, so they do not change with partitioning. One fold follows
    the other; up to ``parallelism`` grid points (default ``folds``) are fitted at once in each. Only the
    columns that training reads are kept in memory.
    """
    estimator = gbt(points[0], seed=seed)
    maps = []
    for p in points:
        maps.append(
            {
                estimator.maxIter: p.max_iter,
                estimator.maxDepth: p.max_depth,
                estimator.maxBins: p.max_bins,
                estimator.stepSize: p.step_size,
                estimator.minInfoGain: p.min_info_gain,
            }
        )
    fold = fold_number(F.col(id_col), folds, seed).alias("fold")
    rows = train.select(NORMALIZED, LABEL_INDEX, fold).persist()
    cv = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=maps,
        evaluator=weighted_f1_evaluator(),
        numFolds=folds,
        foldCol="fold",
        seed=seed,
        parallelism=parallelism or folds,
    )
    try:
        require_binary(rows)
        return cv.fit(rows)
    finally:
        rows.unpersist()


def best_index(metrics: list[float]) -> int:
    """Index of the highest metric; ties go to the first point."""
    best = 0
    for i, m in enumerate(metrics):
        if m > metrics[best]:
            best = i
    return best
