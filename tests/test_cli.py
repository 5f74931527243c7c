"""The command-line runner calls a job and writes its result."""

from __future__ import annotations

import os

from loglens.__main__ import main


def test_runner_writes_the_job_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "labels")
    main(["plans.census:index_labels", sf0001, "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["label", "persons", "label_index"]
    assert written.count() == 2
