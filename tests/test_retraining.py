"""Drift, retraining on events, and scoring of new people by another application."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from loglens.operators.training import GBTParams
from loglens.plans.modelstore import use_trained_models


SCORE = """
import sys
from pyspark.ml import Estimator
from loglens.plans.training import score_csv_file
from loglens.session import build_session

def fit(*args, **kwargs):
    raise AssertionError("nothing may be trained here")

Estimator.fit = fit
spark = build_session("local[2]", shuffle_partitions=2)
score_csv_file(spark, *sys.argv[1:3]).write.parquet(sys.argv[3])
"""


def test_another_application_scores_a_file(spark, sf001, scratch):
    registry, out = os.path.join(scratch, "registry"), os.path.join(scratch, "scored")
    use_trained_models(spark, sf001, registry, GBTParams(max_iter=2))
    lines = [r.line for r in spark.read.parquet(f"{sf001}/census_csv.parquet").orderBy("line_id").limit(2000).collect()]
    number = [f"{i},{line}" for i, line in enumerate(lines[1:]) if line]
    # People made up for the test: a category never seen, a missing age, and no label.
    whole = next(line for line in lines[1:] if line.count(",") == 14 and ",," not in line).split(",")
    number += [",".join(["9001", whole[0], " Unheard of", *whole[2:]]), ",".join(["9002", "", *whole[1:]])]
    number += [",".join(["9003", *whole[:-1], ""])]
    path = os.path.join(scratch, "people.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join([f"person_id,{lines[0]}", *number]))
    command = [sys.executable, "-c", SCORE, path, registry, out]
    subprocess.run(command, check=True, timeout=200, env=os.environ | {"PYTHONPATH": os.getcwd()})
    scored = spark.read.parquet(out)
    assert scored.count() == len(number)
    assert scored.where("(error is null) <> (prediction is not null) or (prediction is null) <> (predicted_label is null)").isEmpty()
    odd = {r.person_id: r.error for r in scored.where("person_id > 9000").collect()}
    assert odd == {9001: "unseen_value", 9002: "missing_value", 9003: None}
    labels = spark.createDataFrame([(int(x.split(",")[0]), x.split(",")[15]) for x in number if x.count(",") == 15], "person_id long, label string")
    right = scored.join(labels, "person_id").where("label <> '' and error is null").agg(F.avg((F.col("label") == F.col("predicted_label")).cast("int")))
    assert right.first()[0] >= 0.76
