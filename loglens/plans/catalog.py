"""Batch jobs over the archive and the topic registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import catalog as cat
from loglens.operators import registry as reg
from loglens.session import run_dir
from loglens.sources.tables import read_spread, read_table


def list_topic_messages(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Archived messages of one topic, or all of them when no topic is given."""
    return cat.list_messages(read_table(spark, data_dir, "archive"), topic)


def list_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered topic with its id and name, as stored."""
    return cat.list_topics(read_table(spark, data_dir, "topics"))


def messages_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """All archived messages numbered by topic, then arrival (doc_id) order."""
    return cat.messages_by_topic(read_table(spark, data_dir, "archive"))


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived messages and distinct keys per topic, with the topic's registered name."""
    return cat.topic_message_counts(
        read_table(spark, data_dir, "archive"), read_table(spark, data_dir, "topics")
    )


def reconcile_archive_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads whose copies differ between the topic log and the archive."""
    return cat.reconcile(read_spread(spark, data_dir, "topic_log"), read_spread(spark, data_dir, "archive"))


def register_topic_names(spark: SparkSession, data_dir: str, registry_path: str | None = None) -> DataFrame:
    """Resolve requested names against a copy of the registry and append the new ones to it.

    The registry copy lives at ``registry_path`` (a fresh run folder by default, seeded from
    the ``topics`` table). Running again with the same requests appends nothing, because the
    new names then exist.
    """
    path = registry_path or f"{run_dir(spark, 'registry')}/topics"
    try:
        registry = spark.read.parquet(path)
        registry.schema
    except Exception:
        read_table(spark, data_dir, "topics").write.mode("errorifexists").parquet(path)
        registry = spark.read.parquet(path)
    resolved = reg.resolve_names(read_table(spark, data_dir, "topic_requests"), registry)
    resolved = resolved.checkpoint(eager=True)
    reg.new_registry_rows(resolved).write.mode("append").parquet(path)
    return resolved


def repair_archive(spark: SparkSession, data_dir: str, archive_path: str | None = None) -> DataFrame:
    """Add the payloads that the topic log holds and the archive lost; returns the added documents.

    Documents are appended to the archive at ``archive_path``; by default that is a copy of the table, so
    that the table stays as it is. Existing documents are not touched, and a second run adds nothing.
    """
    root = run_dir(spark, "repair_archive")
    if archive_path is None:
        archive_path = f"{root}/archive"
        read_table(spark, data_dir, "archive").write.parquet(archive_path)
    archive = spark.read.parquet(archive_path)
    missing = cat.missing_documents(read_spread(spark, data_dir, "topic_log"), archive)
    # Stored first, so that a failed append can be told from a finished one and ids are drawn once.
    missing.write.parquet(f"{root}/added")
    added = spark.read.parquet(f"{root}/added")
    added.write.mode("append").parquet(archive_path)
    return added


# Reference SQL (DuckDB dialect) stating exactly what the jobs above return, over tables
# registered as views under their names. Used by the tests to check the Spark plans.

LIST_TOPIC_MESSAGES_SQL = "SELECT doc_id, topic, key, message FROM archive"

LIST_TOPICS_SQL = "SELECT topic_id, name FROM topics"

MESSAGES_BY_TOPIC_SQL = """
SELECT row_number() OVER (ORDER BY topic ASC NULLS LAST, doc_id) AS position, doc_id, topic, key, message
FROM archive
"""

TOPIC_MESSAGE_COUNTS_SQL = """
SELECT a.topic, t.name, a.messages, a.distinct_keys
FROM (SELECT topic, count(*) AS messages, count(DISTINCT key) AS distinct_keys FROM archive GROUP BY topic) a
LEFT JOIN topics t ON t.topic_id = a.topic
"""

_NAME_WS = (
    "[ \\t\\n\\x0B\\f\\r\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]"
)

REGISTER_TOPIC_NAMES_SQL = f"""
WITH cleaned AS (
  SELECT regexp_replace(
    replace(replace(replace(replace(replace(replace(replace(replace(name,
      '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;'),
      '/', '&#x2F;'), '\\', '&#x5C;'), '`', '&#96;'),
    '^{_NAME_WS}+|{_NAME_WS}+$', '', 'g') AS name
  FROM topic_requests
),
asked AS (SELECT name, count(*) AS requests FROM cleaned WHERE name <> '' GROUP BY name),
known AS (SELECT name, min(topic_id) AS topic_id FROM topics GROUP BY name)
SELECT a.name, coalesce(k.topic_id, substr(sha256(a.name), 1, 24)) AS topic_id,
       k.topic_id IS NOT NULL AS existed, a.requests
FROM asked a LEFT JOIN known k ON a.name = k.name
"""
