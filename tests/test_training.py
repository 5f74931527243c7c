"""Training and scoring: quality above a majority-class baseline, laws, and save/load."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidator

from loglens.operators.training import GBTParams, cross_validate, fit_gbt
from loglens.plans import monitoring, training


def test_tuned_classifier_quality(spark, sf001):
    trained = training.train_classifier(spark, sf001).first()
    assert trained["folds"] == 3 and trained["grid_points"] == 1
    assert trained["mean_f1"] >= 0.74
    report = training.evaluate_classifier(spark, sf001).first()
    assert report["mismatched"] == report["rows"] - report["matched"]
    assert math.isclose(report["accuracy_percent"], 100.0 * report["matched"] / report["rows"])
    assert math.isclose(report["error"], 1.0 - report["weighted_f1"])
    assert report["accuracy_percent"] >= 76 and report["weighted_f1"] >= 0.74
    held_out = training.evaluate_test_split(spark, sf001).first()
    assert held_out["accuracy_percent"] >= 76


def test_single_fit_size_and_accuracy(spark, sf001):
    row = training.train_gbt(spark, sf001).first()
    assert row["trees"] == 120 and row["max_depth_seen"] <= 5
    assert row["validation_accuracy"] >= 0.76


def test_batch_scores_and_match_flags(spark, sf001):
    rows = training.score_census_batch(spark, sf001).collect()
    assert all(r["matched"] == float(r["predicted_label"] == r["label"]) for r in rows)
    assert sum(r["matched"] for r in rows) / len(rows) >= 0.76


def test_reloaded_classifier_predicts_the_same(spark, sf001):
    rows = training.reload_classifier(spark, sf001).collect()
    assert rows and all(r["prediction"] == r["reloaded_prediction"] for r in rows)


def test_class_sample_rows_are_of_the_class(spark, sf001):
    rows = training.class_sample(spark, sf001).collect()
    assert 0 < len(rows) <= 10
    assert all(r["label_index"] == 1.0 for r in rows)
    assert len({r["person_id"] for r in rows}) == len(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_scoring_keeps_every_record(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    scored = monitoring.score_log_events(spark, sf001)
    rows = scored.collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/topic_log.parquet").count()
    ok = [r for r in rows if r["error"] is None]
    assert all(r["inferred"] is not None and r["time"] is not None for r in ok)
    assert all(r["inferred"] is None and r["matched"] is None for r in rows if r["error"] is not None)
    assert sum(r["matched"] for r in ok) / len(ok) >= 0.76
    per_key = monitoring.match_rate_by_key(spark, sf001).collect()
    assert sum(r["events"] for r in per_key) == len(ok)


def test_grid_marks_one_best_point(spark, sf001):
    rows = training.cross_validate_grid(spark, sf001, grid={"max_iter": [5, 10], "max_depth": [3]}).collect()
    assert len(rows) == 2 and sum(r["best"] for r in rows) == 1
    best = max(rows, key=lambda r: r["mean_f1"])
    assert best["best"]


@pytest.mark.parametrize(
    "fit, estimator, read",
    [
        (fit_gbt, GBTClassifier, {"norm_features", "label_index"}),
        (
            lambda rows, params: cross_validate(rows, [params], folds=2),
            CrossValidator,
            {"norm_features", "label_index", "fold"},
        ),
    ],
)
def test_training_keeps_only_the_columns_it_reads(spark, monkeypatch, fit, estimator, read):
    people = [(i, Vectors.dense(i % 7, i % 3), float(i % 7 > 3), "unused") for i in range(60)]
    rows = spark.createDataFrame(people, ["person_id", "norm_features", "label_index", "label"])
    given, fit_rows = [], estimator.fit

    def watched(self, dataset, *args):
        given.append((set(dataset.columns), dataset.storageLevel.useMemory, dataset))
        return fit_rows(self, dataset, *args)

    monkeypatch.setattr(estimator, "fit", watched)
    fit(rows, GBTParams(max_iter=1, max_depth=1))
    columns, kept, dataset = given[0]
    assert columns == read and kept
    assert not dataset.storageLevel.useMemory


def test_people_from_csv_keep_their_texts_as_written(spark, scratch):
    # Made-up people: a column of codes that looks like numbers.
    with open(os.path.join(scratch, "people.csv"), "w") as out:
        out.write("person_id,age,workclass,hours-per-week\n7, 39,007,40\n12345678901, 41.5,010, \n")
    people = training.persons_from_csv(spark, scratch).orderBy("age").collect()
    assert [tuple(p) for p in people] == [("7", 39.0, "007", 40.0), ("12345678901", 41.5, "010", None)]
