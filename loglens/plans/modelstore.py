"""Fit-once store for the feature chain and the tuned classifier of a labelled table.

Scoring jobs need the models that training produced. The store keeps, per labelled table and
training settings, one finished run folder holding ``features`` (fitted chain), ``splits``
(featurised rows by split) and ``classifier`` (cross-validated model with its evaluator). A
run is recorded as finished only after all three are written, so a crash mid-way leaves no
half-written run behind the pointer, and a later call simply trains again in a new folder.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.training import GBTParams, cross_validate
from loglens.plans.census import SPEC, census, featurize_and_split_to
from loglens.session import shared_dir, table_path
from loglens.sources import models as model_io
from loglens.sources.splits import read_split

# Iterations of the stored model unless a caller asks for another count.
TRAINING_ITERATIONS = 120
# Session setting that names a folder for models which other applications share.
MODEL_ROOT = "spark.loglens.modelRoot"


def model_root(spark: SparkSession) -> str:
    """Where splits and models are kept: the folder set for it, or this session's shared folder."""
    return (spark.conf.get(MODEL_ROOT, None) or f"{shared_dir(spark)}/loglens").rstrip("/")


def _table_state(spark: SparkSession, data_dir: str) -> str:
    """The labelled table's files with their sizes and times; it changes when the table does."""
    meta = ("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = spark.read.parquet(table_path(data_dir, "census")).select(*meta).distinct()
    state = files.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    return f"{data_dir.rstrip('/')}|{state[0]}|{state[1]}"


@dataclass
class TrainedModels:
    root: str
    features: PipelineModel
    classifier: CrossValidatorModel
    params: GBTParams
    folds: int
    classifier_root: str = ""

    @property
    def best(self):
        return self.classifier.bestModel

    def split(self, spark: SparkSession, n: int) -> DataFrame:
        return read_split(spark, f"{self.root}/splits", n)


_LOADED: dict[str, TrainedModels] = {}


def _fingerprint(table: str, params: GBTParams, folds: int, seed: int) -> str:
    text = f"{table}|{sorted(asdict(params).items())}|{folds}|{seed}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def _finished_root(spark: SparkSession, base: str) -> str | None:
    """The run folder recorded as finished below ``base``, if any."""
    try:
        return spark.read.parquet(f"{base}/finished").first()["root"]
    except AnalysisException:  # nothing was recorded
        return None


def _mark_finished(spark: SparkSession, base: str, root: str) -> None:
    spark.createDataFrame([(root,)], "root string").coalesce(1).write.mode("overwrite").parquet(
        f"{base}/finished"
    )


def featurized_splits(spark: SparkSession, data_dir: str, seed: int = 42) -> str:
    """Folder of the featurised splits (and fitted chain) of a labelled table, written once.

    Layout as in :func:`loglens.plans.census.featurize_and_split_to`.
    """
    key = hashlib.sha1(f"{_table_state(spark, data_dir)}|{seed}".encode()).hexdigest()[:16]
    base = f"{model_root(spark)}/splits/{key}"
    if base in _SPLITS:
        return _SPLITS[base]
    root = _finished_root(spark, base)
    if root is None:
        root = f"{base}/{uuid.uuid4().hex}"
        featurize_and_split_to(census(spark, data_dir), root, seed=seed)
        _mark_finished(spark, base, root)
    _SPLITS[base] = root
    return root


_SPLITS: dict[str, str] = {}


def train_run(
    spark: SparkSession,
    splits_root: str,
    root: str,
    params: GBTParams,
    folds: int = 3,
    seed: int = 42,
) -> TrainedModels:
    """Cross-validate on split 1 of the featurised splits, refit the best point, save it."""
    train = read_split(spark, f"{splits_root}/splits", 1)
    cv_model = cross_validate(train, [params], folds=folds, id_col=SPEC.id_col, seed=seed)
    model_io.save_model(cv_model, f"{root}/classifier", overwrite=True)
    return TrainedModels(
        splits_root, model_io.load_features(f"{splits_root}/features"), cv_model, params, folds
    )


def trained_models(
    spark: SparkSession,
    data_dir: str,
    params: GBTParams | None = None,
    folds: int = 3,
    seed: int = 42,
) -> TrainedModels:
    """The models for the labelled table in ``data_dir``: loaded when trained before, else trained.

    ``root`` of the result is the featurised-splits folder; the classifier is saved in its own
    run folder (``classifier_root``).
    """
    params = params or GBTParams(max_iter=TRAINING_ITERATIONS)
    key = _fingerprint(_table_state(spark, data_dir), params, folds, seed)
    base = f"{model_root(spark)}/models/{key}"
    if base in _LOADED:
        return _LOADED[base]
    splits_root = featurized_splits(spark, data_dir, seed)
    root = _finished_root(spark, base)
    if root is not None:
        found = TrainedModels(
            splits_root,
            model_io.load_features(f"{splits_root}/features"),
            model_io.load_classifier(f"{root}/classifier"),
            params,
            folds,
        )
    else:
        root = f"{base}/{uuid.uuid4().hex}"
        found = train_run(spark, splits_root, root, params, folds, seed)
        _mark_finished(spark, base, root)
    found.classifier_root = root
    _LOADED[base] = found
    return found


def use_trained_models(spark: SparkSession, data_dir: str, registry: str, params: GBTParams | None = None) -> None:
    """Put the models of the labelled table in use in a registry that has none in use yet."""
    if model_io.model_in_use(spark, registry) is None:
        models = trained_models(spark, data_dir, params)
        model_io.use_model(spark, registry, model_io.register_model(models.features, models.best, registry))
