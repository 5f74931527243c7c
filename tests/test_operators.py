"""Distributed building blocks against plain computations on rows built here."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loglens.operators.lookup import join_small
from loglens.operators.ordering import number_rows
from loglens.operators.registry import resolve_names
from loglens.operators.rows import rows_where
from loglens.plans import monitoring
from tests.conftest import assert_same_rows


def _skewed_rows(n: int = 3000):
    rng = random.Random(7)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"g{rng.randrange(40)}")
        rows.append((i, group, rng.randrange(50)))
    return rows


def test_number_rows_matches_sorting_per_group(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "id long, grp string, t int").repartition(5)
    out = number_rows(df, [F.col("t").asc(), F.col("id").asc()], group_by=["grp"], out="n", start=1)
    got = {r["id"]: r["n"] for r in out.collect()}
    want = {}
    for grp in {g for _, g, _ in rows}:
        members = sorted((t, i) for i, g, t in rows if g == grp)
        for pos, (_, i) in enumerate(members, start=1):
            want[i] = pos
    assert got == want


def test_number_rows_without_groups_is_a_global_order(spark):
    rows = _skewed_rows(500)
    df = spark.createDataFrame(rows, "id long, grp string, t int")
    out = number_rows(df, [F.col("grp").asc_nulls_last(), F.col("id").asc()], out="n")
    got = [r["id"] for r in out.orderBy("n").collect()]
    want = [i for _, i in sorted(((g is None, g or "", i), i) for i, g, _ in rows)]
    assert got == want
    assert sorted(r["n"] for r in out.collect()) == list(range(len(rows)))


def test_join_small_same_rows_either_way(spark):
    big = spark.createDataFrame([(i % 5, i) for i in range(200)], "k int, v int")
    small = spark.createDataFrame([(k, f"name{k}") for k in range(4)], "k int, name string")
    broadcast = sorted(join_small(big, small, ["k"], "left").collect())
    planned = sorted(join_small(big, small, ["k"], "left", row_limit=0).collect())
    assert broadcast == planned and len(broadcast) == 200


def test_rows_where_keeps_matching_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, s string")
    assert [r["id"] for r in rows_where(df, F.col("s").isNotNull()).orderBy("id").collect()] == [1, 3]


def test_new_ids_avoid_taken_ids(spark):
    clash = hashlib.sha256(b"fresh").hexdigest()[:24]
    registry = spark.createDataFrame([(clash, "other"), ("a" * 24, "known")], "topic_id string, name string")
    # Made-up requests: a new name whose natural id is taken, a known name, and a blank one.
    requests = spark.createDataFrame([(1, "fresh"), (2, " known "), (3, "  ")], "req_id long, name string")
    rows = {r["name"]: r for r in resolve_names(requests, registry).collect()}
    assert set(rows) == {"fresh", "known"}
    assert rows["known"]["existed"] and rows["known"]["topic_id"] == "a" * 24
    assert not rows["fresh"]["existed"] and rows["fresh"]["topic_id"] not in {clash, "a" * 24}
    assert len(rows["fresh"]["topic_id"]) == 24


def test_hot_person_copies_collapse(spark):
    from loglens.operators.features import CENSUS, valid_rows, validate_rows

    cols = ["person_id", "age", "workclass", "education", "education_num", "marital_status", "occupation",
            "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "label"]
    hot = (1, 30, " A", " B", 9.0, " M", " O", " R", " X", " F", 0.0, 0.0, 40.0, " low")
    # Made-up rows: one person repeated for a third of the table, plus distinct others.
    rows = [hot] * 300 + [(i, 30, " A", " B", 9.0, " M", " O", " R", " X", " F", 0.0, 0.0, 40.0, " high")
                          for i in range(2, 602)]
    schema = ("person_id long, age int, workclass string, education string, education_num double, "
              "marital_status string, occupation string, relationship string, race string, sex string, "
              "capital_gain double, capital_loss double, hours_per_week double, label string")
    df = spark.createDataFrame(rows, schema).select(*cols).repartition(6)
    checked = {r["person_id"]: r for r in validate_rows(df, CENSUS).collect()}
    assert checked[1]["copies"] == 300 and checked[1]["valid"]
    assert len(checked) == 601
    assert valid_rows(df, CENSUS).count() == 601


def test_spread_leaves_wide_inputs_alone(spark):
    from loglens.sources.tables import spread

    wide = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_more_labels_and_categories_than_a_driver_should_hold(spark, sf0001, scratch):
    """Every person made up here has an occupation and a label of their own."""
    people = pq.read_table(os.path.join(sf0001, "census.parquet")).to_pandas().dropna().head(1)
    people = people.loc[people.index.repeat(10_001)].assign(person_id=range(10_001))
    people["occupation"] = [f" job {i}" for i in range(10_001)]
    people["label"] = [" high", " low", *(f" label {i}" for i in range(9_999))]
    people.to_parquet(os.path.join(scratch, "census.parquet"))
    log = pq.read_table(os.path.join(sf0001, "topic_log.parquet"))
    pq.write_table(log, os.path.join(scratch, "topic_log.parquet"))
    for job, sql in (
        (monitoring.decode_failures, monitoring.DECODE_FAILURES_SQL),
        (monitoring.match_report, monitoring.MATCH_REPORT_SQL),
    ):
        assert_same_rows(job(spark, scratch), scratch, sql)
