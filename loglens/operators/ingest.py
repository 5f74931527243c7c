"""Validation, cleaning and wrapping of raw posts before they enter the topic log.

A post carries a topic, a key and a JSON message. Topic and key are HTML-escaped and trimmed,
the message only trimmed; then each field must be non-empty and the message must be exactly
one JSON value. Accepted payloads are wrapped with the post's arrival time in the envelope the
log stores, and archived bare. All of it is column expressions on the posts: one narrow map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.envelopes import envelope, utc_millis_text, with_parsed
from loglens.functions.text import blank, clean_label, trim_space
from loglens.functions.validation import required_errors
from loglens.operators.rows import rows_where

TOPIC_REQUIRED = "Topic required"
KEY_REQUIRED = "Message key required"
MESSAGE_REQUIRED = "Message name required"
INVALID_JSON = "Invalid JSON"


def sanitize(posts: DataFrame) -> DataFrame:
    """Escaped and trimmed topic and key, trimmed message; other columns unchanged."""
    return posts.withColumns(
        {
            "topic": clean_label(F.col("topic")),
            "key": clean_label(F.col("key")),
            "message": trim_space(F.col("message")),
        }
    )


def field_errors() -> F.Column:
    """One message per null or empty cleaned field, in topic, key, message order."""
    return required_errors(
        [
            (F.col("topic"), TOPIC_REQUIRED),
            (F.col("key"), KEY_REQUIRED),
            (F.col("message"), MESSAGE_REQUIRED),
        ]
    )


def validate(posts: DataFrame) -> DataFrame:
    """Adds ``errors`` and ``valid`` to cleaned posts (JSON is not checked here)."""
    return posts.withColumn("errors", field_errors()).withColumn("valid", F.size("errors") == 0)


def wrap(posts: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Adds ``parsed``, ``time`` (UTC text, milliseconds) and ``value`` (the envelope or null).

    The message is trimmed and parsed as exactly one JSON value; the envelope is built from
    the parsed value, so the log holds canonical JSON whatever the spacing of the post.
    """
    trimmed = posts.withColumn("_text", trim_space(F.col("message")))
    parsed = with_parsed(trimmed, "_text", "_payload", "_is_object")
    time_text = utc_millis_text(F.col(time_col))
    ok = F.col("_payload").isNotNull()
    return parsed.withColumns(
        {
            "parsed": ok,
            "time": time_text,
            "value": F.when(ok, envelope(F.col("_payload"), time_text)),
            "payload": F.when(ok, F.to_json(F.col("_payload"))),
        }
    ).drop("_text", "_is_object", "_payload")


def ingest(posts: DataFrame) -> DataFrame:
    """Per post: status, ordered errors, cleaned topic and key, envelope and archived payload."""
    cleaned = sanitize(posts)
    wrapped = wrap(cleaned)
    errors = F.concat(
        field_errors(),
        F.when(~blank(F.col("message")) & ~F.col("parsed"), F.array(F.lit(INVALID_JSON))).otherwise(
            F.array().cast("array<string>")
        ),
    )
    staged = wrapped.withColumn("errors", errors)
    accepted = F.size("errors") == 0
    return staged.select(
        "sub_id",
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "errors",
        "topic",
        F.col("key").alias("log_key"),
        F.when(accepted, F.col("value")).alias("log_value"),
        F.when(accepted, F.col("payload")).alias("archive_message"),
        "received_at",
    )


def reject_summary(ingested: DataFrame) -> DataFrame:
    """Rejected posts per cleaned topic and reason (a post counts once per reason).

    Rejected posts are selected with :func:`rows_where`: exploding the bare error column would
    let the optimizer infer a non-empty filter and push it, with the whole cleaning and parsing
    inlined, into the scan.
    """
    rejected = rows_where(ingested.select("topic", "errors"), F.size("errors") > 0)
    reasons = rejected.select("topic", F.explode("errors").alias("reason"))
    return reasons.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("posts"))


def duplicate_posts(posts: DataFrame) -> DataFrame:
    """(topic, key, message) of cleaned posts seen two or more times, with first and last post.

    One grouped aggregate; min/max of (received_at, sub_id) structs combine map-side, so a
    payload repeated millions of times is still reduced before the shuffle.
    """
    cleaned = sanitize(posts)
    complete = ~blank(F.col("topic")) & ~blank(F.col("key")) & ~blank(F.col("message"))
    counted = F.when(complete, F.struct(F.col("received_at"), F.col("sub_id")))
    grouped = cleaned.groupBy("topic", "key", "message").agg(
        F.count(counted).alias("posts"),
        F.min(counted).alias("_first"),
        F.max(counted).alias("_last"),
    )
    return grouped.where(F.col("posts") >= 2).select(
        "topic",
        "key",
        "message",
        "posts",
        F.col("_first.sub_id").alias("first_sub_id"),
        F.col("_last.sub_id").alias("last_sub_id"),
        F.col("_first.received_at").alias("first_at"),
        F.col("_last.received_at").alias("last_at"),
    )
