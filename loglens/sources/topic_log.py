"""The topic log: keyed records with the record layout of a Kafka source.

Records carry ``key`` and ``value`` (bytes), ``topic``, ``partition``, ``offset``,
``timestamp`` and ``timestampType``. Two transports share that layout:

* a Parquet folder partitioned by ``topic`` and ``partition`` (the file log), read in batch or
  as a file stream, and appended to by :func:`append_records`;
* a Kafka cluster, through Spark's Kafka connector (:func:`read_kafka_stream`), when the
  connector is on the classpath.

Functions here take DataFrames in that layout, so they work on either transport.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.text import utf8_text

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The whole file log (or one Parquet file of records) as a batch DataFrame."""
    return spark.read.parquet(path)


def with_columns(schema: T.StructType, extra: T.StructType | None) -> T.StructType:
    out = T.StructType(list(schema.fields))
    for f in extra.fields if extra else []:
        out = out.add(f)
    return out


def read_file_log(spark: SparkSession, path: str, extra_columns: T.StructType | None = None) -> DataFrame:
    """A file log folder with its declared column types (partition folders included)."""
    return spark.read.schema(with_columns(RECORD_SCHEMA, extra_columns)).parquet(path)


def read_log_stream(
    spark: SparkSession,
    folder: str,
    file_name: str | None = None,
    max_files_per_trigger: int | None = None,
    extra_columns: T.StructType | None = None,
) -> DataFrame:
    """The file log as a stream, from the earliest file; later appends arrive as new batches.

    ``file_name`` restricts the stream to matching files of the folder (a glob), which lets a
    single Parquet file of records act as a log.
    """
    reader = spark.readStream.schema(with_columns(RECORD_SCHEMA, extra_columns))
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_kafka_stream(
    spark: SparkSession, servers: str, topics: Sequence[str], starting: str = "earliest"
) -> DataFrame:
    """Subscribe to Kafka topics (requires the Kafka connector on the classpath)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .load()
    )


def project_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text next to topic, partition, offset and append time."""
    return records.select(
        "topic",
        "partition",
        "offset",
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
        "timestamp",
    )


def partitions_filter(pairs: Sequence[tuple[str, int]]) -> Column:
    """A predicate selecting the listed (topic, partition) pairs; pushed to the scan."""
    cond = F.lit(False)
    for topic, partition in pairs:
        cond = cond | ((F.col("topic") == F.lit(topic)) & (F.col("partition") == F.lit(partition)))
    return cond


def scan_partitions(records: DataFrame, pairs: Sequence[tuple[str, int]]) -> DataFrame:
    """Every record of the listed topic partitions, read-only (no consumer position moves)."""
    return project_records(records.where(partitions_filter(pairs)))


def end_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: count, first, last and next offset, and the append time range."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") + F.lit(1)).alias("next_offset"),
        F.min("timestamp").alias("first_appended"),
        F.max("timestamp").alias("last_appended"),
    )


def from_offsets(records: DataFrame, topic: str, start: str | Mapping[int, int] = "earliest") -> DataFrame:
    """Records of one topic from a starting point, as a subscriber would receive them.

    ``earliest`` gives every record; ``latest`` none of those present now (only later
    appends); a mapping gives, per partition, offsets at or after the given one, and partitions
    missing from it start at their earliest record.
    """
    rows = records.where(F.col("topic") == F.lit(topic))
    if start == "earliest":
        pass
    elif start == "latest":
        rows = rows.where(F.lit(False))
    elif isinstance(start, Mapping):
        cond = F.lit(True)
        for partition, offset in start.items():
            cond = cond & ~(
                (F.col("partition") == F.lit(int(partition))) & (F.col("offset") < F.lit(int(offset)))
            )
        rows = rows.where(cond)
    else:
        raise ValueError("start must be 'earliest', 'latest' or a partition-to-offset mapping")
    return project_records(rows)


def append_records(records: DataFrame, log_path: str, by: Sequence[str] = ("topic", "partition")) -> None:
    """Append records to the file log, one folder per topic and partition, or per value of the columns ``by``.

    A Spark write commits all its files or none, so a failed append leaves the log unchanged.
    One writer per topic partition at a time is the caller's contract (as with a broker).
    """
    records.write.mode("append").partitionBy(*by).parquet(log_path)


def write_kafka(records: DataFrame, servers: str) -> None:
    """Append records (``topic``, ``key``, ``value``) to Kafka; the broker assigns offsets.

    Requires the Kafka connector on the classpath.
    """
    (
        records.select("topic", "key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .save()
    )


def subscribe(
    spark: SparkSession,
    folder: str,
    topic: str,
    start: str | Mapping[int, int] = "latest",
    file_name: str | None = None,
    max_files_per_trigger: int | None = None,
    starts_path: str | None = None,
) -> DataFrame:
    """Subscribe to one topic of a file log as a stream, from a starting point.

    As :func:`subscribe_records`, with projected records (key and value as text).
    """
    return project_records(
        subscribe_records(spark, folder, topic, start, file_name, max_files_per_trigger, starts_path)
    )


def _latest_starts(spark: SparkSession, records: DataFrame, starts_path: str | None) -> DataFrame:
    """(partition, _from): the end offset of every partition, as it was at the first call for ``starts_path``."""
    schema = "partition int, _from bigint"
    ends = records.groupBy("partition").agg((F.max("offset") + F.lit(1)).alias("_from"))
    if not starts_path:
        return ends
    try:
        saved = spark.read.schema(schema).parquet(starts_path)
    except AnalysisException:
        saved = None
    if saved is None or saved.isEmpty():
        # A row for no partition tells a topic that had no records from offsets never saved.
        first = spark.range(1).select(F.lit(-1).alias("partition"), F.lit(0).cast("bigint").alias("_from"))
        ends.union(first).coalesce(1).write.mode("append").parquet(starts_path)
        saved = spark.read.schema(schema).parquet(starts_path)
    return saved


def subscribe_records(
    spark: SparkSession,
    folder: str,
    topic: str,
    start: str | Mapping[int, int] = "latest",
    file_name: str | None = None,
    max_files_per_trigger: int | None = None,
    starts_path: str | None = None,
) -> DataFrame:
    """The records of one topic of a file log as a stream, from a starting point.

    ``earliest`` streams every record; ``latest`` only records appended after the call (the
    end offset of every partition is read once, at subscription, and earlier offsets are
    skipped); a mapping from partition to offset starts those partitions there and the others
    at their earliest record. With ``starts_path``, a folder beside the stream's checkpoint, the
    offsets of ``latest`` are saved at the first start and used again after a restart, so that
    records appended in between are not skipped.
    """
    stream = read_log_stream(spark, folder, file_name, max_files_per_trigger)
    stream = stream.where(F.col("topic") == F.lit(topic))
    if start == "earliest":
        return stream
    if start == "latest":
        reader = spark.read.option("pathGlobFilter", file_name) if file_name else spark.read
        current = reader.schema(RECORD_SCHEMA).parquet(folder).where(F.col("topic") == F.lit(topic))
        ends = _latest_starts(spark, current, starts_path)
        # One row per partition of one topic: a small, bounded side of a stream-static join.
        joined = stream.join(F.broadcast(ends), "partition", "left")
        return joined.where(F.col("_from").isNull() | (F.col("offset") >= F.col("_from"))).drop("_from")
    if isinstance(start, Mapping):
        cond = F.lit(True)
        for partition, offset in start.items():
            cond = cond & ~((F.col("partition") == F.lit(int(partition))) & (F.col("offset") < F.lit(int(offset))))
        return stream.where(cond)
    raise ValueError("start must be 'earliest', 'latest' or a partition-to-offset mapping")
