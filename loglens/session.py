"""Session settings and the shared working folder.

Every job that writes intermediate or durable output (models, splits, the file log, stream
checkpoints) does so below one shared folder. On a cluster that folder is the one Spark already
uses for reliable checkpoints (``spark.checkpoint.dir``), so that it survives the loss of any
executor; a machine-local temporary folder is never used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings the jobs rely on: event times are UTC instants, JSON payloads may repeat a
# member (the last one wins, as in JavaScript), and adaptive execution re-plans joins and
# shuffles from runtime sizes.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


# Settings for sessions the library builds itself: streaming state (window summaries, seen
# keys) lives in RocksDB rather than on the JVM heap, so it can outgrow executor memory.
BUILD_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "loglens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above and the Spark UI off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **BUILD_SETTINGS}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Reads ``SparkContext.getCheckpointDir()`` first, then the ``spark.checkpoint.dir`` setting.
    Raises when neither is set, because no job here may fall back to a local folder.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call sparkContext.setCheckpointDir)"
        )
    return directory.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/loglens/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table called ``name`` inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
