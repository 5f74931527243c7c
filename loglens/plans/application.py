"""The whole application: posts are ingested into the topic log, and a monitor scores what the log holds.

The two halves are streams of their own that meet in the log alone. Posts that are rejected never reach
the monitor, and either half can be stopped and started again without the other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loglens.operators import scoring as sc
from loglens.operators.training import GBTParams
from loglens.plans.census import SPEC
from loglens.plans.ingest import TAGS, open_log
from loglens.plans.modelstore import TRAINING_ITERATIONS, use_trained_models
from loglens.plans.streams import ingest_writer, submissions_path
from loglens.session import run_dir
from loglens.sources import models as model_io
from loglens.sources import topic_log
from loglens.streaming import monitor
from loglens.streaming.runner import start

# The session table with the summary of all topics.
SUMMARY = "application_summary"


@dataclass
class Application:
    """The running queries, and the summary that the monitor keeps."""

    ingest: StreamingQuery
    monitor: StreamingQuery
    summary: monitor.RunningSummary

    def stop(self) -> None:
        """Stop both queries; a batch under way is finished by the next start."""
        self.ingest.stop()
        self.monitor.stop()


def _monitor(
    spark: SparkSession, root: str, registry: str, max_files_per_trigger: int | None = None
) -> tuple[DataStreamWriter, monitor.RunningSummary]:
    """The monitor's writer and summary, with the model in use, over the log below ``root``."""
    log = topic_log.read_log_stream(
        spark, f"{root}/log", max_files_per_trigger=max_files_per_trigger, extra_columns=TAGS
    )
    features, classifier = model_io.load_model_in_use(spark, registry)
    scored = sc.score_events(log, SPEC, features, classifier, null_failed_time=False)
    summary = monitor.RunningSummary(spark, f"{root}/monitor", SUMMARY)
    return monitor.summary_writer(monitor.summarise_stream(scored), summary.checkpoint), summary


def start_application(
    spark: SparkSession, posts_path: str, root: str, registry: str, interval: str = "10 seconds"
) -> Application:
    """Ingest posts as their files arrive and monitor them, until stopped.

    ``root`` takes the log, the archive, the rejected posts and both checkpoints; a later call with the
    same ``root``, also by another application, goes on where this one stopped. The model is the one that
    ``registry`` has in use at the start.
    """
    open_log(spark, f"{root}/log")
    writer, summary = _monitor(spark, root, registry)
    ingest = start(ingest_writer(spark, posts_path, root), available_now=False, interval=interval)
    return Application(ingest, summary.follow(start(writer, available_now=False, interval=interval)), summary)


def ingest_and_monitor(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    posts_path: str | None = None,
    max_iter: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take all posts there are through the application; per key and 4-minute window, what was scored.

    As :func:`start_application`, but each half stops when it has read everything. ``posts_path`` names a
    folder of submission files instead of the table of ``data_dir``. The models trained on the labelled
    table are put in use below ``root`` first, unless a model is in use there.
    """
    root = root or run_dir(spark, "application")
    use_trained_models(spark, data_dir, f"{root}/registry", GBTParams(max_iter=max_iter or TRAINING_ITERATIONS))
    start(ingest_writer(spark, posts_path or submissions_path(data_dir), root, max_files_per_trigger)).awaitTermination()
    open_log(spark, f"{root}/log")
    writer, summary = _monitor(spark, root, f"{root}/registry", max_files_per_trigger)
    start(writer).awaitTermination()
    return summary.current()
