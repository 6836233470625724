"""Message topics: landed tables, live subscriptions and topic sinks.

A landed topic table has the columns of Spark's Kafka source (topic,
partition, offset, timestamp, timestampType, key, value). Landing is
at-least-once, so a record (topic, partition, offset) can occur in several
rows with identical content; every reader here counts it once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitflow.functions.layout import DETECTOR_TOPIC

RECORD_KEY = ("topic", "partition", "offset")

# Schema of a landed record, the same as Spark's Kafka source without headers.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

ENVELOPE = ("partition", "offset", "timestamp", "key", "value")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed topic table stored as parquet."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def unique_records(landed: DataFrame) -> DataFrame:
    """Each landed record once.

    Repeated deliveries of a record (topic, partition, offset) are identical
    rows, so whole-row ``distinct`` removes them with a hash aggregation
    that combines copies inside each task before the shuffle; removing them
    by key alone would need a sort-based aggregation over the payloads.
    """
    return landed.select(*[f.name for f in LANDED_SCHEMA.fields]).distinct()


def payload_digest(value: Column) -> Column:
    """SHA-256 digest of a payload as 32 raw bytes (null for a null payload)."""
    return F.unhex(F.sha2(value, 256))


def topic_records(
    landed: DataFrame,
    topic: str = DETECTOR_TOPIC,
    columns: Sequence[str] = ENVELOPE,
    unique: bool = False,
    payload_lengths: bool = False,
    payload_digests: bool = False,
) -> DataFrame:
    """Records of one topic (exact name), each once, with partition, offset
    and ``columns``.

    Copies of a record are identical, so distinct rows over any columns that
    include (partition, offset) are the records; asking only for the columns
    a job needs keeps the others out of the scan. With ``unique=True`` the
    input already holds each record once (the table kept by
    :func:`orbitflow.operators.dedup.merge_new_records`) and no shuffle is
    needed.

    With ``payload_lengths=True`` the payload is replaced by its length in
    bytes, ``value_length`` (null for a null payload), before records are
    deduplicated: jobs that only measure payloads then shuffle a few bytes
    per record instead of the payload. ``payload_digests=True`` adds the
    SHA-256 digest, ``value_sha256``, for jobs that compare payloads.
    """
    cols = list(dict.fromkeys(["partition", "offset", *columns]))
    picked = [F.col(c) for c in cols]
    if payload_lengths or payload_digests:
        picked = [F.col(c) for c in cols if c != "value"] + [F.length("value").alias("value_length")]
    if payload_digests:
        picked.append(payload_digest(F.col("value")).alias("value_sha256"))
    chosen = landed.where(F.col("topic") == F.lit(topic)).select(*picked)
    return chosen if unique else chosen.distinct()


def read_topic_stream(
    spark: SparkSession,
    topic: str = DETECTOR_TOPIC,
    *,
    bootstrap_servers: str | None = None,
    landed_path: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` as a stream of records with a binary payload.

    With ``bootstrap_servers`` this is Spark's Kafka source; further
    ``kafka.*`` and source options pass through ``options``. With
    ``landed_path`` the stream reads parquet files of landed records in that
    folder as they appear, with the fixed landed schema, and keeps the topic.
    """
    opts = dict(options or {})
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
        )
        for k, v in opts.items():
            reader = reader.option(k, v)
        return reader.load().select(*[f.name for f in LANDED_SCHEMA.fields])
    if landed_path is None:
        raise ValueError("give bootstrap_servers for a live topic or landed_path for landed files")
    reader = spark.readStream.schema(LANDED_SCHEMA)
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.parquet(landed_path).where(F.col("topic") == F.lit(topic))


def write_topic(
    df: DataFrame,
    topic: str | None = None,
    *,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    mode: str = "append",
    options: dict[str, str] | None = None,
) -> None:
    """Publish the ``key`` and ``value`` columns of ``df`` as messages.

    With ``bootstrap_servers`` the rows go to a Kafka topic (at-least-once);
    with ``path`` they are written as parquet with the same two columns, the
    offline stand-in for a topic.
    """
    messages = df.select("key", "value")
    if bootstrap_servers:
        writer = (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
        )
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if path is None:
        raise ValueError("give bootstrap_servers for a live topic or path for an offline sink")
    messages.write.mode(mode).parquet(path)


def resume_topic_stream(
    spark: SparkSession,
    commits: DataFrame,
    group_id: str,
    topic: str = DETECTOR_TOPIC,
    *,
    bootstrap_servers: str,
    partitions: Sequence[int] = (),
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribes to ``topic`` from the group's newest committed offsets.

    Positions are read first, one row per partition, and passed to Kafka as
    ``startingOffsets``; partitions of ``partitions`` that the group never
    committed start at the earliest offset.
    """
    from orbitflow.operators.commits import group_positions, starting_offsets

    positions = group_positions(commits, group_id, topic)
    opts = {"startingOffsets": starting_offsets(positions, topic, partitions), **(options or {})}
    return read_topic_stream(spark, topic, bootstrap_servers=bootstrap_servers, options=opts)
