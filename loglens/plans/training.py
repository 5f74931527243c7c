"""Training, tuning and evaluation jobs for the boosted-tree classifier.

Models come from :mod:`loglens.plans.modelstore` (fitted once per table and settings). Scoring
is a plain ``transform`` of the featurised split, a narrow map with no shuffle; the reports
aggregate the scored rows with a single grouped count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import features as fx
from loglens.operators import metrics
from loglens.operators.scoring import label_text, score_people
from loglens.operators.training import (
    PREDICTION,
    GBTParams,
    best_index,
    cross_validate,
    fit_gbt,
    grid_points,
)
from loglens.plans.census import SPEC, census, featurize_and_split_to
from loglens.plans.modelstore import TRAINING_ITERATIONS, featurized_splits, train_run, trained_models
from loglens.session import run_dir
from loglens.sources import models as model_io
from loglens.sources.splits import read_split
from loglens.sources.tables import read_census_csv, spread


def _params(max_iter: int | None) -> GBTParams:
    return GBTParams(max_iter=max_iter or TRAINING_ITERATIONS)


def train_classifier(
    spark: SparkSession, data_dir: str, max_iter: int | None = None, folds: int = 3
) -> DataFrame:
    """Cross-validate the one-point grid on split 1, refit on all of it and save the model."""
    models = trained_models(spark, data_dir, _params(max_iter), folds)
    best = models.best
    metrics_ = list(models.classifier.avgMetrics)
    row = (
        models.folds,
        len(metrics_),
        len(best.trees),
        int(best.numFeatures),
        float(metrics_[best_index(metrics_)]),
    )
    return spark.createDataFrame(
        [row], "folds int, grid_points int, trees int, num_features int, mean_f1 double"
    )


def train_gbt(spark: SparkSession, data_dir: str, max_iter: int | None = None) -> DataFrame:
    """One boosted-tree fit on split 1 (no tuning): size, depth and validation accuracy."""
    splits = f"{featurized_splits(spark, data_dir)}/splits"
    model = fit_gbt(read_split(spark, splits, 1), _params(max_iter))
    scored = model.transform(read_split(spark, splits, 2))
    accuracy = scored.agg(
        F.try_divide(
            F.count_if(F.col(PREDICTION) == F.col(fx.LABEL_INDEX)).cast("double"), F.count(F.lit(1))
        ).alias("validation_accuracy")
    )
    return accuracy.select(
        F.lit(len(model.trees)).cast("int").alias("trees"),
        F.lit(max(t.depth for t in model.trees)).cast("int").alias("max_depth_seen"),
        F.lit(int(model.numFeatures)).cast("int").alias("num_features"),
        "validation_accuracy",
    )


def cross_validate_grid(
    spark: SparkSession,
    data_dir: str,
    grid: dict[str, list] | None = None,
    folds: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Mean cross-validated weighted F1 of every grid point; the best one is marked.

    The default grid is the single full training configuration (120 trees), whose scores are
    stored with the trained model. Other grids are fitted when asked for.
    """
    points = grid_points(grid or {})
    models = trained_models(spark, data_dir, _params(None), folds, seed)
    if points == [models.params]:
        # The stored model was tuned on exactly this grid and these folds.
        scores = list(models.classifier.avgMetrics)
    else:
        train = models.split(spark, 1)
        scores = list(cross_validate(train, points, folds=folds, id_col=SPEC.id_col, seed=seed).avgMetrics)
    best = best_index(scores)
    rows = [
        (p.max_iter, p.max_depth, p.max_bins, float(p.step_size), float(p.min_info_gain), float(s), i == best)
        for i, (p, s) in enumerate(zip(points, scores))
    ]
    return spark.createDataFrame(
        rows,
        "max_iter int, max_depth int, max_bins int, step_size double, min_info_gain double, "
        "mean_f1 double, best boolean",
    )


def score_split(spark: SparkSession, data_dir: str, split: int = 2, max_iter: int | None = None) -> DataFrame:
    """Predicted class index next to the true one for every person of a split."""
    models = trained_models(spark, data_dir, _params(max_iter))
    scored = models.best.transform(models.split(spark, split))
    return scored.select(SPEC.id_col, fx.LABEL_INDEX, PREDICTION)


def _evaluate(spark: SparkSession, data_dir: str, split: int, max_iter: int | None) -> DataFrame:
    models = trained_models(spark, data_dir, _params(max_iter))
    loaded = model_io.load_classifier(f"{models.classifier_root}/classifier")
    scored = loaded.bestModel.transform(models.split(spark, split))
    return metrics.quality_report(scored)


def evaluate_classifier(spark: SparkSession, data_dir: str, max_iter: int | None = None) -> DataFrame:
    """Load the saved classifier and report its quality on the validation split."""
    return _evaluate(spark, data_dir, 2, max_iter)


def evaluate_test_split(spark: SparkSession, data_dir: str, max_iter: int | None = None) -> DataFrame:
    """The saved classifier's quality on the held-out test split."""
    return _evaluate(spark, data_dir, 3, max_iter)


def score_census_batch(spark: SparkSession, data_dir: str, max_iter: int | None = None) -> DataFrame:
    """Score every valid person and flag whether the predicted label text equals the label."""
    models = trained_models(spark, data_dir, _params(max_iter))
    labels = fx.fitted_labels(models.features, SPEC)
    valid = fx.valid_rows(census(spark, data_dir), SPEC)
    scored = models.best.transform(fx.transform(models.features, valid, SPEC))
    predicted = label_text(F.col(PREDICTION), labels)
    return scored.select(
        SPEC.id_col,
        SPEC.label,
        PREDICTION,
        predicted.alias("predicted_label"),
        (predicted == F.col(SPEC.label)).cast("double").alias("matched"),
    )


def reload_classifier(spark: SparkSession, data_dir: str, max_iter: int | None = None) -> DataFrame:
    """Save the tuned model, load it back, and predict the validation split with both."""
    models = trained_models(spark, data_dir, _params(max_iter))
    path = f"{run_dir(spark, 'classifier')}/classifier"
    model_io.save_model(models.classifier, path, overwrite=True)
    loaded = model_io.load_classifier(path).bestModel
    saved = models.best.copy()
    saved.setPredictionCol("saved_prediction").setRawPredictionCol("saved_raw").setProbabilityCol(
        "saved_probability"
    )
    both = loaded.transform(saved.transform(models.split(spark, 2)))
    return both.select(
        SPEC.id_col,
        F.col("saved_prediction").alias("prediction"),
        F.col(PREDICTION).alias("reloaded_prediction"),
    )


def class_sample(
    spark: SparkSession, data_dir: str, cls: float = 1.0, n: int = 10, max_iter: int | None = None
) -> DataFrame:
    """Up to ``n`` validation persons of one true class, with prediction, label and vector."""
    models = trained_models(spark, data_dir, _params(max_iter))
    rows = models.split(spark, 2).where(F.col(fx.LABEL_INDEX) == F.lit(cls))
    picked = rows.orderBy(SPEC.id_col).limit(n)
    scored = models.best.transform(picked)
    return fx.as_arrays(
        scored.select(SPEC.id_col, PREDICTION, SPEC.label, fx.LABEL_INDEX, fx.INDEXED), fx.INDEXED
    )


def persons_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """The people of a header CSV file under the labelled table's column names; blank fields are null."""
    rows = read_census_csv(spark, csv_path, infer_types=False)
    columns = []
    for name in rows.columns:
        column, own = F.col(f"`{name}`"), name.strip().replace("-", "_")
        if own in (*SPEC.numeric, "fnlwgt"):
            column = F.trim(column).try_cast("double")
        else:
            column = F.when(F.trim(column) != "", column)
        columns.append(column.alias(own))
    return rows.select(*columns)


def score_csv_file(spark: SparkSession, csv_path: str, registry: str) -> DataFrame:
    """Score the people of a header CSV file with the model that ``registry`` has in use; trains nothing.

    One row per line: person_id, prediction (a class index), predicted_label and error, which says why a
    person cannot be scored. The file needs no label. It may have a column person_id; else the lines are
    numbered, with gaps.
    """
    features, classifier = model_io.load_model_in_use(spark, registry)
    people = persons_from_csv(spark, csv_path)
    number = F.col(SPEC.id_col).try_cast("bigint") if SPEC.id_col in people.columns else F.monotonically_increasing_id()
    scored = score_people(people.withColumn(SPEC.id_col, number), SPEC, features, classifier)
    return scored.select(SPEC.id_col, "prediction", "predicted_label", "error")


def train_from_csv(spark: SparkSession, csv_path: str, root: str, max_iter: int | None = None) -> DataFrame:
    """Train from a header CSV file; save both models below ``root`` and report validation quality.

    Writes ``persons`` (the lines with the ids they were given), ``quarantine`` (incomplete persons),
    ``splits``, ``features`` and ``classifier``. ``root`` must be new.
    """
    numbered = persons_from_csv(spark, csv_path).withColumn(SPEC.id_col, F.monotonically_increasing_id())
    # Stored first, so that every later pass sees the same ids.
    numbered.write.parquet(f"{root}/persons")
    persons = spread(spark.read.parquet(f"{root}/persons"))
    featurize_and_split_to(persons, root)
    models = train_run(spark, root, root, _params(max_iter))
    valid = spark.read.parquet(f"{root}/splits").count()
    quality = metrics.quality_report(models.best.transform(models.split(spark, 2)))
    return quality.select(
        F.lit(persons.count()).cast("bigint").alias("lines"),
        F.lit(valid).cast("bigint").alias("valid_persons"),
        F.col("rows").alias("validation_persons"),
        "accuracy_percent",
        "weighted_f1",
    )
