"""Feature chain laws checked against plain computations on the assembled vectors."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from loglens.operators import features as fx
from loglens.plans import census
from tests.conftest import rows_of_sql


def test_indexed_vectors_follow_slot_recoding(spark, sf001):
    assembled = {r["person_id"]: r["features"] for r in census.assemble_features(spark, sf001).collect()}
    recode = {}
    for r in census.index_feature_slots(spark, sf001).collect():
        recode.setdefault(r["slot"], {})[r["value"]] = r["slot_index"]
    featurized = census.featurize_census(spark, sf001).collect()
    assert len(featurized) == len(assembled)
    for r in featurized:
        raw = assembled[r["person_id"]]
        want = [recode[i][v] if i in recode else v for i, v in enumerate(raw)]
        assert r["indexed_features"] == want
        total = sum(abs(v) for v in want)
        norm = r["norm_features"]
        if total == 0:
            assert norm == want
        else:
            assert all(math.isclose(a, b / total, rel_tol=1e-12, abs_tol=1e-15) for a, b in zip(norm, want))
            assert math.isclose(sum(abs(v) for v in norm), 1.0, rel_tol=1e-9)


def test_p2_normalisation_has_unit_length(spark, sf0001):
    rows = census.normalize_features(spark, sf0001, p=2.0).collect()
    for r in rows:
        length = math.sqrt(sum(v * v for v in r["norm_features"]))
        assert length == 0 or math.isclose(length, 1.0, rel_tol=1e-9)


def test_split_is_stable_and_proportional(spark):
    big = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    first = {r["person_id"]: r["split"] for r in census.split_census(spark, big).collect()}
    again = census.split_census(spark, big)
    assert {r["person_id"]: r["split"] for r in again.repartition(7).collect()} == first
    n = len(first)
    assert n >= 10_000
    for split, weight in ((1, 0.64), (2, 0.16), (3, 0.2)):
        share = sum(1 for s in first.values() if s == split) / n
        assert abs(share - weight) <= 0.015


def test_written_splits_read_back_unchanged(spark, sf0001, scratch):
    root = os.path.join(scratch, "fas")
    written = {r["person_id"]: r for r in census.featurize_and_split(spark, sf0001, out_root=root).collect()}
    for split in (1, 2, 3):
        part = census.read_split(spark, sf0001, split=split, out_root=os.path.join(scratch, f"again{split}"))
        rows = part.collect()
        assert rows and all(r["split"] == split for r in rows)
        for r in rows:
            assert r.asDict() == written[r["person_id"]].asDict()
    valid = rows_of_sql(
        sf0001,
        """SELECT count(DISTINCT person_id) FROM census WHERE age IS NOT NULL AND workclass IS NOT NULL
           AND education IS NOT NULL AND education_num IS NOT NULL AND marital_status IS NOT NULL
           AND occupation IS NOT NULL AND relationship IS NOT NULL AND race IS NOT NULL
           AND sex IS NOT NULL AND capital_gain IS NOT NULL AND capital_loss IS NOT NULL
           AND hours_per_week IS NOT NULL AND label IS NOT NULL""",
    )[0][0]
    assert len(written) == valid
    quarantine = spark.read.parquet(os.path.join(root, "quarantine"))
    assert quarantine.where("size(null_columns) = 0").count() == 0


def test_reloaded_feature_model_agrees(spark, sf0001, scratch):
    rows = census.reload_feature_model(spark, sf0001, model_path=os.path.join(scratch, "fm")).collect()
    assert rows and all(r["same_as_fitted"] for r in rows)


def test_encoded_messages_round_trip(spark, sf0001):
    import json

    from loglens.plans import ingest

    rows = ingest.encode_census_messages(spark, sf0001, topic="t").collect()
    table = {r["person_id"]: r for r in spark.read.parquet(os.path.join(sf0001, "census.parquet")).collect()}
    assert len(rows) == spark.read.parquet(os.path.join(sf0001, "census.parquet")).count()
    for r in rows:
        msg = json.loads(r["message"])
        src = table[r["person_id"]].asDict()
        src.pop("person_id")
        assert {k.replace("-", "_"): v for k, v in msg.items()} == src
        assert r["topic"] == "t" and r["key"] == "census"


def test_splitting_reads_valid_rows_once(spark, scratch):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(person):
        reads.add(1)
        return person

    # People made up for the test.
    people = spark.range(40).select(
        counted("id").alias(census.SPEC.id_col),
        *[(F.col("id") % (i + 7)).cast("double").alias(c) for i, c in enumerate(census.SPEC.numeric)],
        *[(F.col("id") % (i + 2)).cast("string").alias(c) for i, c in enumerate((*census.SPEC.categorical, census.SPEC.label))],
    )
    paths = census.featurize_and_split_to(people, f"{scratch}/out")
    assert spark.read.parquet(paths["splits"]).count() == 40
    assert reads.value == 40


def test_missing_columns_are_named_for_incomplete_rows_only(spark, monkeypatch):
    named = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def counted(names):
        named.add(1)
        return names

    names_of = fx.null_column_names
    monkeypatch.setattr(fx, "null_column_names", lambda columns: counted(names_of(columns)))
    # People made up for the test: every tenth has no age, and the last has no label either.
    person = F.col("id")
    people = spark.range(40).select(
        person.alias("person_id"),
        *[F.when((person % 10 != 9) | F.lit(c != "age"), 1.0).alias(c) for c in census.SPEC.numeric],
        *[F.lit("a").alias(c) for c in census.SPEC.categorical],
        F.when(person != 39, "b").alias("label"),
    )
    found = {r["person_id"]: r["null_columns"] for r in fx.invalid_rows(people, census.SPEC).collect()}
    assert found == {9: ["age"], 19: ["age"], 29: ["age"], 39: ["age", "label"]}
    assert named.value == 4
