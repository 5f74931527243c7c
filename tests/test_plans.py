"""Physical plans: no Python evaluation, filters at the scan, only needed columns read."""

from __future__ import annotations

import contextlib
import io

import pytest

from loglens.plans import catalog, census, ingest, logs, monitoring

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


JOBS = [
    census.validate_census_rows,
    census.index_categories,
    census.featurize_census,
    census.split_census,
    ingest.sanitize_submissions,
    ingest.wrap_envelopes,
    ingest.submission_reject_summary,
    ingest.duplicate_submissions,
    logs.distinct_log_events,
    logs.event_lateness,
    catalog.topic_message_counts,
    catalog.reconcile_archive_with_log,
    monitoring.decode_failures,
    monitoring.window_summary_4min,
    monitoring.match_report,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_topic_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(catalog.list_topic_messages(spark, sf0001, "some-topic"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,some-topic)]" in text


def test_partition_scan_pushes_both_columns(spark, sf0001):
    text = plan_text(logs.scan_topic_partitions(spark, sf0001, [("a", 0), ("b", 1)]))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "topic" in pushed and "partition" in pushed


def test_window_summary_reads_key_and_value_only(spark, sf0001):
    text = plan_text(monitoring.window_summary_4min(spark, sf0001))
    log_scan = [line for line in text.splitlines() if "ReadSchema: struct<key:binary,value:binary>" in line]
    assert log_scan


def test_hot_key_aggregates_combine_before_the_shuffle(spark, sf0001):
    text = plan_text(monitoring.window_summary_4min(spark, sf0001))
    partial = [line for line in text.splitlines() if "partial_sum(inferred" in line]
    assert partial and "partial_count(inferred" in partial[0]
