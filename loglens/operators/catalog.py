"""Reports over the message archive and the topic registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.envelopes import canonical_json, with_parsed
from loglens.functions.text import utf8_text
from loglens.operators.ordering import number_rows
from loglens.operators.rows import rows_where

ARCHIVE_COLUMNS = ("doc_id", "topic", "key", "message")


def list_messages(archive: DataFrame, topic: str | None = None) -> DataFrame:
    """Archive rows of one topic (exact match), or all rows when topic is null or empty."""
    rows = archive if not topic else archive.where(F.col("topic") == F.lit(topic))
    return rows.select(*ARCHIVE_COLUMNS)


def list_topics(registry: DataFrame) -> DataFrame:
    return registry.select("topic_id", "name")


def messages_by_topic(archive: DataFrame) -> DataFrame:
    """Every archive row with its 1-based position: topic ascending (nulls last), then doc_id."""
    numbered = number_rows(
        archive.select(*ARCHIVE_COLUMNS),
        order_by=[F.col("topic").asc_nulls_last(), F.col("doc_id").asc()],
        out="position",
        start=1,
    )
    return numbered.select("position", *ARCHIVE_COLUMNS)


def topic_message_counts(archive: DataFrame, registry: DataFrame) -> DataFrame:
    """Messages and distinct non-null keys per archive topic, with the registered name.

    The counts shrink the archive to one row per topic before the registry lookup.
    """
    counts = archive.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("key").alias("distinct_keys")
    )
    names = registry.select(F.col("topic_id").alias("topic"), "name")
    return counts.join(names, "topic", "left").select("topic", "name", "messages", "distinct_keys")


def log_payloads(records: DataFrame) -> DataFrame:
    """(topic, key, payload) of log records whose value is a JSON object with ``action``.

    ``payload`` is the action re-serialised canonically (sorted members, normalised numbers).
    """
    texts = records.select(
        "topic", utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("_value")
    )
    parsed = with_parsed(texts, "_value")
    action = F.try_variant_get(F.col("_json"), "$.action", "variant")
    has_action = F.col("_is_object") & F.try_variant_get(F.col("_json"), "$.action", "variant").isNotNull()
    payloads = parsed.select("topic", "key", canonical_json(action).alias("payload"), has_action.alias("_ok"))
    return rows_where(payloads, F.col("_ok")).drop("_ok")


def archive_payloads(archive: DataFrame) -> DataFrame:
    """(topic, key, payload) of archive rows whose message parses as JSON, canonicalised."""
    parsed = with_parsed(archive.select("topic", "key", "message"), "message")
    payloads = parsed.select("topic", "key", canonical_json(F.col("_json")).alias("payload"))
    return rows_where(payloads, F.col("payload").isNotNull())


def reconcile(records: DataFrame, archive: DataFrame) -> DataFrame:
    """Payloads whose copy count differs between the log and the archive.

    Both sides are tagged and unioned, then one grouped count per (topic, key, payload): a
    single shuffle, no join, and partial counts before it.
    """
    log_side = log_payloads(records).select(
        "topic", "key", "payload", F.lit(1).alias("_log"), F.lit(0).alias("_archive")
    )
    archive_side = archive_payloads(archive).select(
        "topic", "key", "payload", F.lit(0).alias("_log"), F.lit(1).alias("_archive")
    )
    counted = log_side.unionByName(archive_side).groupBy("topic", "key", "payload").agg(
        F.sum("_log").cast("bigint").alias("log_copies"),
        F.sum("_archive").cast("bigint").alias("archive_copies"),
    )
    return counted.where(F.col("log_copies") != F.col("archive_copies"))


def missing_documents(records: DataFrame, archive: DataFrame) -> DataFrame:
    """A new document (doc_id, topic, key, message) for every copy that the log has more than the archive.

    The ids are random: store the result before using it twice.
    """
    lost = reconcile(records, archive).where("log_copies > archive_copies")
    copies = F.explode(F.sequence(F.lit(1), F.col("log_copies") - F.col("archive_copies")))
    lost = lost.select("topic", "key", F.col("payload").alias("message"), copies.alias("_copy"))
    doc_id = F.substring(F.sha2(F.uuid().cast("binary"), 256), 1, 24)
    return lost.select(doc_id.alias("doc_id"), "topic", "key", "message")
