"""Ingest jobs: raw posts to the topic log, the archive and a reject table.

The flow follows "log first": accepted envelopes are appended to the log, and the archive is
written from the records the log accepted, so an archive write can never precede its log
record. Every output table has one partition per ingest batch, and every row its post id; a batch
that runs again (after a failure, or a stream replaying it) reads the partition it began and adds
only the posts missing there, so it neither loses nor duplicates records, whatever came before it.
Offsets continue from a small end-offset snapshot kept beside the log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.envelopes import envelope, utc_millis_text
from loglens.functions.text import utf8_text
from loglens.operators import ingest as ig
from loglens.operators.lookup import join_small
from loglens.operators.ordering import number_rows
from loglens.session import run_dir
from loglens.sources import topic_log
from loglens.sources.tables import read_spread, read_table


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread(spark, data_dir, "submissions")


# Extra columns the file log and the archive keep next to each record: the post it came from
# and the ingest batch that wrote it, which partitions the table.
TAGS = T.StructType([T.StructField("sub_id", T.LongType()), T.StructField("ingest_batch", T.LongType())])
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("sub_id", T.LongType()),
        T.StructField("ingest_batch", T.LongType()),
        T.StructField("topic", T.StringType()),
    ]
)


def _existing(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def _begun(spark: SparkSession, path: str, batch_id: int, schema: T.StructType | None = None) -> DataFrame | None:
    """What the table at ``path`` holds of one ingest batch; no other partition is read or listed."""
    reader = (spark.read.schema(schema) if schema is not None else spark.read).option("basePath", path)
    try:
        return reader.parquet(f"{path}/ingest_batch={batch_id}")
    except AnalysisException:
        return None


def _not_in(rows: DataFrame, begun: DataFrame | None) -> DataFrame:
    """The rows of the posts that a begun batch has not written."""
    return rows if begun is None else rows.join(begun.select("sub_id"), "sub_id", "left_anti")


def read_written_log(spark: SparkSession, path: str) -> DataFrame:
    return topic_log.read_file_log(spark, path, TAGS)


def sanitize_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned topic, key and message of every post."""
    return ig.sanitize(posts(spark, data_dir)).select("sub_id", "topic", "key", "message")


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post, the missing-field errors after cleaning."""
    return ig.validate(ig.sanitize(posts(spark, data_dir))).select("sub_id", "valid", "errors")


def wrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post with a message: whether it is JSON, the UTC time text and the envelope."""
    rows = posts(spark, data_dir).where(F.col("message").isNotNull())
    return ig.wrap(rows).select("sub_id", "parsed", "time", "value")


def submission_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected posts per cleaned topic and reason."""
    return ig.reject_summary(ig.ingest(posts(spark, data_dir)))


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads posted two or more times to one topic under one key."""
    return ig.duplicate_posts(posts(spark, data_dir))


def log_ends(records: DataFrame | None) -> DataFrame | None:
    """Next offset per topic partition of an existing log."""
    if records is None:
        return None
    return topic_log.end_offsets(records).select("topic", "partition", "next_offset")


def number_for_log(accepted: DataFrame, ends: DataFrame | None) -> DataFrame:
    """Log records for accepted posts: partition 0 of their topic, offsets after the end.

    Offsets follow received_at, then sub_id, within each topic; the numbering is distributed
    (see :mod:`loglens.operators.ordering`), then shifted by the topic's current next offset.
    """
    numbered = number_rows(
        accepted,
        order_by=[F.col("received_at").asc(), F.col("sub_id").asc()],
        group_by=["topic"],
        out="_n",
    )
    if ends is not None:
        starts = ends.where(F.col("partition") == 0).select("topic", F.col("next_offset").alias("_start"))
        numbered = join_small(numbered, starts, ["topic"], "left")
    else:
        numbered = numbered.withColumn("_start", F.lit(None).cast("bigint"))
    return numbered.select(
        F.col("log_key").cast("binary").alias("key"),
        F.col("log_value").cast("binary").alias("value"),
        "topic",
        F.lit(0).alias("partition"),
        (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_n")).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        "sub_id",
        "ingest_batch",
    )


ENDS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _ends_path(log_path: str) -> str:
    """Folder beside the file log holding its end offsets after every ingest batch."""
    return f"{log_path.rstrip('/')}_ends"


def _merge_ends(parts: list[DataFrame]) -> DataFrame:
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return merged.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def _ends_before(spark: SparkSession, log_path: str, batch_id: int, begun: DataFrame | None) -> DataFrame | None:
    """End offsets of the log before ``batch_id`` plus whatever that batch already appended.

    Every batch leaves a snapshot of one row per topic partition. That of the batch before is read; only
    where batch numbers have a gap are the others searched.
    """
    parts = []
    snapshots = _existing(spark, f"{_ends_path(log_path)}/batch_id={batch_id - 1}", ENDS_SCHEMA)
    if snapshots is None:
        snapshots = _existing(spark, _ends_path(log_path), ENDS_SCHEMA)
        if snapshots is not None:
            latest = snapshots.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
            snapshots = None if latest is None else snapshots.where(F.col("batch_id") == latest)
    if snapshots is not None:
        parts.append(snapshots.drop("batch_id"))
    if begun is not None:
        parts.append(log_ends(begun))
    return _merge_ends(parts) if parts else None


LOG_SCHEMA = topic_log.with_columns(topic_log.RECORD_SCHEMA, TAGS)


def open_log(spark: SparkSession, log_path: str) -> None:
    """Make sure that the file log exists, so that it can be subscribed to before its first record."""
    topic_log.append_records(spark.createDataFrame([], LOG_SCHEMA), log_path, BY_BATCH)


BY_BATCH = ("ingest_batch", "topic", "partition")


def publish(
    ingested: DataFrame, log_path: str, batch_id: int = 0, current: DataFrame | None = None
) -> DataFrame:
    """Append this batch's accepted posts that are not in the log yet; return their records.

    Offsets continue from ``current`` (a log to continue, such as a Kafka topic's export) or
    from the end offsets kept beside the file log. After the append the new end offsets are
    saved as this batch's snapshot.
    """
    spark = ingested.sparkSession
    accepted = ingested.where(F.col("status") == F.lit("accepted")).withColumn(
        "ingest_batch", F.lit(batch_id).cast("bigint")
    )
    begun = _begun(spark, log_path, batch_id, LOG_SCHEMA)
    ends = _ends_before(spark, log_path, batch_id, begun)
    if current is not None:
        ends = _merge_ends([log_ends(current)] + ([ends] if ends is not None else []))
    if ends is not None:
        ends = ends.checkpoint(eager=True)
    topic_log.append_records(number_for_log(_not_in(accepted, begun), ends), log_path, BY_BATCH)
    records = _begun(spark, log_path, batch_id, LOG_SCHEMA)
    if records is None:  # no post was accepted
        records = spark.createDataFrame([], LOG_SCHEMA)
    after = _merge_ends(([ends] if ends is not None else []) + [log_ends(records)])
    after.write.mode("overwrite").parquet(f"{_ends_path(log_path)}/batch_id={batch_id}")
    return records


def archive_from_log(records: DataFrame, archive_path: str, batch_id: int = 0) -> None:
    """Archive the bare payload of this batch's log records not archived yet, by topic."""
    spark = records.sparkSession
    rows = records.select(
        F.concat(
            F.lpad(F.hex(F.unix_seconds(F.col("timestamp"))), 8, "0"),
            F.substring(F.sha2(F.concat_ws("|", "topic", "partition", "offset"), 256), 1, 16),
        ).alias("doc_id"),
        utf8_text(F.col("key")).alias("key"),
        # Written back from the parsed value, so that strings and nulls stay JSON.
        F.to_json(F.try_variant_get(F.try_parse_json(utf8_text(F.col("value"))), "$.action", "variant")).alias(
            "message"
        ),
        "partition",
        "offset",
        "sub_id",
        "ingest_batch",
        "topic",
    )
    rows = _not_in(rows, _begun(spark, archive_path, batch_id, ARCHIVE_SCHEMA))
    rows.write.mode("append").partitionBy("ingest_batch", "topic").parquet(archive_path)


def record_rejects(ingested: DataFrame, rejects_path: str, batch_id: int = 0) -> None:
    """Append this batch's rejected posts (with their errors) not recorded yet."""
    spark = ingested.sparkSession
    rejected = ingested.where(F.col("status") == F.lit("rejected")).select(
        "sub_id", "topic", "log_key", "errors", "received_at", F.lit(batch_id).cast("bigint").alias("ingest_batch")
    )
    rejected = _not_in(rejected, _begun(spark, rejects_path, batch_id))
    rejected.write.mode("append").partitionBy("ingest_batch").parquet(rejects_path)


def ingest_batch(posts_df: DataFrame, root: str, batch_id: int = 0, current_log: DataFrame | None = None) -> dict[str, str]:
    """Ingest one batch of posts into ``root``: results, log, then archive, then rejects.

    Every step appends only what the same batch id has not written yet, so running a batch
    again after a failure completes it without duplicates.
    """
    paths = {k: f"{root}/{k}" for k in ("ingested", "log", "archive", "rejects")}
    spark = posts_df.sparkSession
    results = ig.ingest(posts_df).withColumn("ingest_batch", F.lit(batch_id).cast("bigint"))
    begun = _begun(spark, paths["ingested"], batch_id)
    _not_in(results, begun).write.mode("append").partitionBy("ingest_batch").parquet(paths["ingested"])
    ingested = _begun(spark, paths["ingested"], batch_id, results.schema)
    if ingested is None:  # a batch without posts
        return paths
    records = publish(ingested, paths["log"], batch_id, current_log)
    archive_from_log(records, paths["archive"], batch_id)
    record_rejects(ingested, paths["rejects"], batch_id)
    return paths


INGEST_COLUMNS = ("sub_id", "status", "errors", "topic", "log_key", "log_value", "archive_message")


def ingest_submissions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validate, clean, wrap, log, archive and reject every post; one result row per post."""
    paths = ingest_batch(posts(spark, data_dir), root or run_dir(spark, "ingest"))
    return spark.read.parquet(paths["ingested"]).select(*INGEST_COLUMNS)


def publish_envelopes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append accepted envelopes after the current end of the given log; the new records."""
    current = read_table(spark, data_dir, "topic_log")
    paths = ingest_batch(posts(spark, data_dir), root or run_dir(spark, "publish"), current_log=current)
    records = read_written_log(spark, paths["log"])
    return records.select(
        "sub_id",
        "topic",
        "partition",
        "offset",
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
        "timestamp",
    )


def encode_census_messages(
    spark: SparkSession, data_dir: str, topic: str = "census-feed", key: str = "census"
) -> DataFrame:
    """Every labelled row as a keyed JSON message for ``topic``, ready to post for ingest.

    Members are the row's columns from ``age`` to ``label`` under their event names
    (hyphenated), strings as stored and nulls written as JSON null; the row id is left out.
    """
    from loglens.plans.census import SPEC

    table = read_table(spark, data_dir, "census")
    members = table.columns[table.columns.index("age") : table.columns.index("label") + 1]
    payload = F.to_json(
        F.struct(*[F.col(c).alias(SPEC.event_name(c)) for c in members]),
        {"ignoreNullFields": "false"},
    )
    return table.select(SPEC.id_col, F.lit(topic).alias("topic"), F.lit(key).alias("key"), payload.alias("message"))


# Registered name of the topic that jobs take unless a caller chooses another.
CENSUS_TOPIC = "census-feed"


def registered_topic(spark: SparkSession, data_dir: str, name: str = CENSUS_TOPIC) -> str:
    """The smallest topic id that is registered under ``name``."""
    topic = read_table(spark, data_dir, "topics").where(F.col("name") == name).agg(F.min("topic_id")).first()[0]
    if topic is None:
        raise ValueError(f"no topic is registered as {name}; name one")
    return topic


# Columns of a header file that hold numbers.
NUMBERS = ("age", "fnlwgt", "education-num", "capital-gain", "capital-loss", "hours-per-week")


def messages_from_lines(lines: DataFrame) -> DataFrame:
    """(line_id, message) for every line (line_id, line) that holds a person, with the header's names as members.

    Headers and blank lines hold none. A field that is empty, missing, or no number where one belongs is
    null; texts keep their leading space.
    """
    is_header = F.col("line").startswith("age,")
    header = lines.where(is_header).select("line").first()
    people = lines.where(~is_header & (F.trim("line") != ""))
    fields = F.split("line", ",")
    members = []
    for i, name in enumerate(header["line"].split(",") if header else []):
        text = F.get(fields, F.lit(i))
        value = F.trim(text).try_cast("double") if name in NUMBERS else F.when(F.trim(text) != "", text)
        members.append(value.alias(name))
    message = F.to_json(F.struct(*members), {"ignoreNullFields": "false"}) if members else F.lit("{}")
    return people.select("line_id", message.alias("message"))


def load_csv_into_log(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    key: str = "census",
    root: str | None = None,
    batch_id: int = 0,
) -> DataFrame:
    """Post every person of a labelled file, given as its lines, to a topic; the posted messages.

    The enveloped messages go to the log below ``root``, in line order behind the end of the given log,
    and then, bare, to the archive. ``topic`` is by default the one registered as census-feed. Each run
    has its own folder and posts everything again; with the same ``root`` and ``batch_id``, a run completes
    one that failed.
    """
    root, topic = root or run_dir(spark, "load_csv"), topic or registered_topic(spark, data_dir)
    posted = messages_from_lines(read_spread(spark, data_dir, "census_csv")).select(
        F.col("line_id").alias("sub_id"),
        F.lit(topic).alias("topic"),
        F.lit(key).alias("log_key"),
        envelope(F.parse_json("message"), utc_millis_text(F.current_timestamp())).alias("log_value"),
        F.current_timestamp().alias("received_at"),
        F.lit("accepted").alias("status"),
    )
    records = publish(posted, f"{root}/log", batch_id, current=read_table(spark, data_dir, "topic_log"))
    archive_from_log(records, f"{root}/archive", batch_id)
    message = F.to_json(F.try_variant_get(F.parse_json(utf8_text(F.col("value"))), "$.action", "variant"))
    return records.select(
        F.col("sub_id").alias("line_id"), "topic", "partition", "offset", utf8_text(F.col("key")).alias("key"), message.alias("message")
    )


# Reference SQL (DuckDB dialect) stating exactly what the jobs above return, over tables
# registered as views under their names. Used by the tests to check the Spark plans.

_WS = (
    "[ \\t\\n\\x0B\\f\\r\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]"
)


def _trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _escape_sql(x: str) -> str:
    out = x
    for raw, entity in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"),
                        ("''", "&#x27;"), ("/", "&#x2F;"), ("\\", "&#x5C;"), ("`", "&#96;")]:
        out = f"replace({out}, '{raw}', '{entity}')"
    return out


_CLEANED_CTE = f"""cleaned AS (
  SELECT sub_id, received_at,
         {_trim_sql(_escape_sql('topic'))} AS topic,
         {_trim_sql(_escape_sql('key'))} AS key,
         {_trim_sql('message')} AS message
  FROM submissions
)"""

SANITIZE_SUBMISSIONS_SQL = f"""
WITH {_CLEANED_CTE}
SELECT sub_id, topic, key, message FROM cleaned
"""

_FIELD_ERRORS = """list_filter([
      CASE WHEN topic IS NULL OR topic = '' THEN 'Topic required' END,
      CASE WHEN key IS NULL OR key = '' THEN 'Message key required' END,
      CASE WHEN message IS NULL OR message = '' THEN 'Message name required' END
    ], lambda x: x IS NOT NULL)"""

VALIDATE_SUBMISSIONS_SQL = f"""
WITH {_CLEANED_CTE}
SELECT sub_id, len({_FIELD_ERRORS}) = 0 AS valid, {_FIELD_ERRORS} AS errors FROM cleaned
"""

SUBMISSION_REJECT_SUMMARY_SQL = f"""
WITH {_CLEANED_CTE},
checked AS (
  SELECT topic, {_FIELD_ERRORS}
    || CASE WHEN message <> '' AND NOT coalesce(json_valid(message), false)
            THEN ['Invalid JSON'] ELSE []::VARCHAR[] END AS errors
  FROM cleaned
)
SELECT topic, reason, count(*) AS posts
FROM (SELECT topic, unnest(errors) AS reason FROM checked WHERE len(errors) > 0)
GROUP BY topic, reason
"""

DUPLICATE_SUBMISSIONS_SQL = f"""
WITH {_CLEANED_CTE}
SELECT topic, key, message, count(*) AS posts,
       first(sub_id ORDER BY received_at, sub_id) AS first_sub_id,
       last(sub_id ORDER BY received_at, sub_id) AS last_sub_id,
       min(received_at) AS first_at,
       max(received_at) AS last_at
FROM cleaned
WHERE topic <> '' AND key <> '' AND message <> ''
GROUP BY topic, key, message
HAVING count(*) >= 2
"""
