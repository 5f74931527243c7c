"""Batch jobs over the topic log: projections, partition scans, offsets, duplicates, times."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.envelopes import with_parsed
from loglens.functions.eventtime import parse_event_time, top_level_field
from loglens.functions.text import utf8_text
from loglens.operators.rows import rows_where
from loglens.sources import topic_log
from loglens.sources.tables import read_spread, read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_log")


def records_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log spread over the cluster, for jobs that parse every value."""
    return read_spread(spark, data_dir, "topic_log")


def project_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with key and value as text."""
    return topic_log.project_records(records(spark, data_dir))


def busiest_topics(log: DataFrame, n: int = 2) -> list[str]:
    """The ``n`` topics with most records (a small top-k; ties by name)."""
    top = log.groupBy("topic").count().orderBy(F.desc("count"), F.asc("topic")).limit(n)
    return [r["topic"] for r in top.collect()]


def scan_topic_partitions(
    spark: SparkSession, data_dir: str, pairs: Sequence[tuple[str, int]] | None = None
) -> DataFrame:
    """Every record of the chosen topic partitions (default: partition 0 of two topics)."""
    log = records(spark, data_dir)
    if pairs is None:
        pairs = [(t, 0) for t in busiest_topics(log, 2)]
    return topic_log.scan_partitions(log, pairs)


def log_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, first/last/next offset, first/last append time."""
    return topic_log.end_offsets(records(spark, data_dir))


def read_log_from_offsets(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    start: str | Mapping[int, int] = "earliest",
) -> DataFrame:
    """Records of one topic from a starting point (default: the busiest topic, earliest)."""
    log = records(spark, data_dir)
    chosen = topic if topic is not None else busiest_topics(log, 1)[0]
    return topic_log.from_offsets(log, chosen, start)


def distinct_log_events(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("key", "value")
) -> DataFrame:
    """One row per distinct (key, value) with its copy count and its first record.

    ``columns`` defines a copy (key and value by default); adding ``offset`` keeps every record.

    One grouped aggregate: ``min`` of a (timestamp, topic, partition, offset) struct picks the
    first record and combines map-side, so a payload re-sent very often is reduced early.
    """
    log = records_for_parsing(spark, data_dir)
    first = F.struct("timestamp", "topic", "partition", "offset")
    grouped = log.groupBy(*columns).agg(F.min(first).alias("_first"), F.count(F.lit(1)).alias("copies"))
    out = grouped.select(
        utf8_text(F.col("key")).alias("key") if "key" in columns else F.lit(None).cast("string").alias("key"),
        utf8_text(F.col("value")).alias("value") if "value" in columns else F.lit(None).cast("string").alias("value"),
        F.col("_first.topic").alias("topic"),
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        F.col("_first.timestamp").alias("first_appended"),
        "copies",
    )
    return out


def extract_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-level ``time`` member of each record's value, as text."""
    log = records_for_parsing(spark, data_dir)
    return log.select(
        "topic", "partition", "offset", top_level_field(utf8_text(F.col("value")), "time").alias("time")
    )


def _time_texts(log: DataFrame) -> DataFrame:
    texts = log.select("topic", "partition", "offset", "timestamp", utf8_text(F.col("value")).alias("_v"))
    parsed = with_parsed(texts, "_v")
    member = F.try_variant_get(F.col("_json"), "$.time", "variant")
    text = F.when(
        F.col("_is_object") & (F.schema_of_variant(member) == F.lit("STRING")),
        F.try_variant_get(member, "$", "string"),
    )
    return parsed.select("topic", "partition", "offset", "timestamp", text.alias("time_text"))


def parse_event_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's time text and its strict UTC reading (null when malformed)."""
    texts = _time_texts(records_for_parsing(spark, data_dir))
    return texts.select(
        "topic", "partition", "offset", "time_text", parse_event_time(F.col("time_text")).alias("event_time")
    )


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milliseconds from each event's client time to its append, for records with a valid time."""
    texts = _time_texts(records_for_parsing(spark, data_dir))
    parsed = texts.withColumn("event_time", parse_event_time(F.col("time_text")))
    timed = rows_where(parsed, F.col("event_time").isNotNull())
    micros = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_time"))
    return timed.select(
        "topic",
        "partition",
        "offset",
        "event_time",
        F.col("timestamp").alias("appended"),
        F.floor(micros / F.lit(1000)).cast("bigint").alias("lag_ms"),
    )


# Reference SQL (DuckDB dialect) stating exactly what the jobs above return, over tables
# registered as views under their names. Used by the tests to check the Spark plans.

PROJECT_LOG_RECORDS_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp"
FROM topic_log
"""

SCAN_TOPIC_PARTITIONS_SQL = """
WITH busiest AS (SELECT topic FROM topic_log GROUP BY topic ORDER BY count(*) DESC, topic LIMIT 2)
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp"
FROM topic_log WHERE "partition" = 0 AND topic IN (SELECT topic FROM busiest)
"""

LOG_END_OFFSETS_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, max("offset") + 1 AS next_offset,
       min("timestamp") AS first_appended, max("timestamp") AS last_appended
FROM topic_log GROUP BY topic, "partition"
"""

READ_LOG_FROM_OFFSETS_SQL = """
WITH busiest AS (SELECT topic FROM topic_log GROUP BY topic ORDER BY count(*) DESC, topic LIMIT 1)
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp"
FROM topic_log WHERE topic IN (SELECT topic FROM busiest)
"""

DISTINCT_LOG_EVENTS_SQL = """
SELECT decode(key) AS key, decode(value) AS value,
       first(topic ORDER BY "timestamp", topic, "partition", "offset") AS topic,
       first("partition" ORDER BY "timestamp", topic, "partition", "offset") AS "partition",
       first("offset" ORDER BY "timestamp", topic, "partition", "offset") AS "offset",
       min("timestamp") AS first_appended,
       count(*) AS copies
FROM topic_log GROUP BY key, value
"""

_TIME_TEXT_CTE = """texts AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
  FROM topic_log
),
times AS (
  SELECT *, CASE WHEN json_type(v) = 'OBJECT' AND json_type(v, '$.time') = 'VARCHAR'
                 THEN json_extract_string(v, '$.time') END AS time_text
  FROM texts
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(time_text, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}Z')
                 THEN timezone('UTC', try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.%gZ')) END AS event_time
  FROM times
)"""

EXTRACT_EVENT_TIME_SQL = """
WITH texts AS (
  SELECT topic, "partition", "offset", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
  FROM topic_log
)
SELECT topic, "partition", "offset",
       CASE WHEN json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.time') END AS time
FROM texts
"""

PARSE_EVENT_TIME_SQL = f"""
WITH {_TIME_TEXT_CTE}
SELECT topic, "partition", "offset", time_text, event_time FROM parsed
"""

EVENT_LATENESS_SQL = f"""
WITH {_TIME_TEXT_CTE}
SELECT topic, "partition", "offset", event_time, "timestamp" AS appended,
       floor((epoch_us("timestamp") - epoch_us(event_time)) / 1000)::BIGINT AS lag_ms
FROM parsed WHERE event_time IS NOT NULL
"""
