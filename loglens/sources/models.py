"""Saving and loading fitted models (feature chain and classifier), and the registry scoring jobs load from.

A registry is a folder of models. Each is one pipeline, the feature chain followed by its classifier, so
that the two cannot be mixed up. A small table names the models that were put in use, in turn; the last
one counts. It is written after its model, so a crash on the way leaves the model before it in use.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import Model, PipelineModel
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_model(model, path: str, overwrite: bool = False) -> None:
    """Save any fitted Spark ML model.

    With ``overwrite`` an earlier model at the path is replaced; jobs use it only for folders
    they created themselves in the same run. Without it, an existing path is an error.
    """
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_features(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def load_classifier(path: str) -> CrossValidatorModel:
    """Load a tuned classifier saved with its evaluator and best model."""
    return CrossValidatorModel.load(path)


def register_model(features: PipelineModel, classifier: Model, registry: str) -> str:
    """Save a feature chain and its classifier as one model of the registry; returns the model's name."""
    name = uuid.uuid4().hex
    save_model(PipelineModel([*features.stages, classifier]), f"{registry}/models/{name}")
    return name


def _uses(spark: SparkSession, registry: str) -> DataFrame | None:
    try:
        return spark.read.schema("turn bigint, model string").parquet(f"{registry}/in_use")
    except AnalysisException:
        return None


def model_in_use(spark: SparkSession, registry: str) -> str | None:
    """Name of the registry's model that scoring jobs load, or None when none was put in use."""
    uses = _uses(spark, registry)
    return None if uses is None else uses.agg(F.max_by("model", "turn")).first()[0]


def use_model(spark: SparkSession, registry: str, name: str) -> None:
    """Let scoring jobs load the model ``name`` of the registry from now on."""
    uses = _uses(spark, registry)
    last = None if uses is None else uses.agg(F.max("turn")).first()[0]
    row = [(0 if last is None else last + 1, name)]
    spark.createDataFrame(row, "turn bigint, model string").coalesce(1).write.mode("append").parquet(f"{registry}/in_use")


def load_model_in_use(spark: SparkSession, registry: str) -> tuple[PipelineModel, Model]:
    """The feature chain and the classifier that the registry has in use; an error when it has none."""
    name = model_in_use(spark, registry)
    if name is None:
        raise FileNotFoundError(f"no model is in use in {registry}")
    *chain, classifier = PipelineModel.load(f"{registry}/models/{name}").stages
    return PipelineModel(chain), classifier
