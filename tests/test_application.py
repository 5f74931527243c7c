"""The whole application over posts in several files, stopped and started again by another session."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
from loglens.plans import application, ingest
from loglens.plans.census import SPEC
from tests.conftest import rows_of_spark


def _write(posts, folder, name):
    pq.write_table(posts, os.path.join(folder, f"{name}.parquet"))


def test_a_replayed_batch_changes_nothing_and_reads_its_own_partition(spark, sf0001, scratch):
    posts = ingest.posts(spark, sf0001)
    halves = posts.where("sub_id % 2 = 0"), posts.where("sub_id % 2 = 1")
    for batch_id, half in enumerate(halves):
        paths = ingest.ingest_batch(half, scratch, batch_id)
    tables = ("ingested", "log", "archive", "rejects")
    before = {name: rows_of_spark(spark.read.parquet(paths[name])) for name in tables}
    ingest.ingest_batch(halves[1], scratch, 1)
    assert {name: rows_of_spark(spark.read.parquet(paths[name])) for name in tables} == before
    own = ingest._begun(spark, paths["log"], 1, ingest.LOG_SCHEMA).inputFiles()
    assert own and all("ingest_batch=1/" in name for name in own)
