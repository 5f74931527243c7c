"""The typed event table, and repair of the archive."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglens.functions.envelopes import canonical_json, json_value
from loglens.operators import catalog as cat
from loglens.plans import catalog
from tests.conftest import rows_of_spark


def test_numbers_have_one_form(spark):
    same = ['{"a": 1e2, "b": [1.50, "1.50, 1e2"]}', '{"b": [15e-1, "1.50, 1e2"], "a": 100}', '{"a": 100.0, "b": [1.5, "1.50, 1e2"]}']
    other = ['{"a": 100.5}', '{"a": 1e300}', '{"a": -0.25, "q\\"1.0": "x\\\\"}', '{"a": 20000000000.0}', "[]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(same + other)], "i int, t string")
    got = [r[0] for r in df.select("i", canonical_json(json_value(F.col("t"))).alias("c")).orderBy("i").select("c").collect()]
    assert set(got[:3]) == {'{"a":100,"b":[1.5,"1.50, 1e2"]}'}
    assert got[3:] == ['{"a":100.5}', '{"a":1.0E300}', '{"a":-0.25,"q\\"1.0":"x\\\\"}', '{"a":20000000000}', "[]"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_archive_lacks_nothing(spark, scratch, folder):
    data_dir, path = os.path.join(os.environ["TEST_DATA_DIR"], folder), os.path.join(scratch, "archive")
    before = spark.read.parquet(f"{data_dir}/archive.parquet")
    before.write.parquet(path)
    lost = catalog.reconcile_archive_with_log(spark, data_dir).where("log_copies > archive_copies")
    want = lost.agg(F.sum(F.col("log_copies") - F.col("archive_copies"))).first()[0]
    added = catalog.repair_archive(spark, data_dir, path)
    assert added.count() == want > 0
    after, log = spark.read.parquet(path), spark.read.parquet(f"{data_dir}/topic_log.parquet")
    assert cat.reconcile(log, after).where("log_copies > archive_copies").isEmpty()
    assert after.select("doc_id").distinct().count() == before.count() + want
    assert added.where("not doc_id rlike '^[0-9a-f]{24}$'").isEmpty()
    assert rows_of_spark(after.join(added, "doc_id", "left_anti")) == rows_of_spark(before.select(*after.columns))
    assert catalog.repair_archive(spark, data_dir, path).count() == 0
