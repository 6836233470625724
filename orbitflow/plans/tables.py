"""Readers for the tables of a folder and the decoded views built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitflow.functions.layout import DETECTOR_TOPIC
from orbitflow.operators.decode import message_words, unpack_hits
from orbitflow.sources.run_files import read_run_file_table
from orbitflow.sources.topic import ENVELOPE, read_landed, topic_records

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("leader_epoch", T.IntegerType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("commit_time", T.TimestampType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic table, every topic, repeated deliveries included."""
    return read_landed(spark, table_path(tables_dir, "daq_messages"))


def run_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_run_file_table(spark, table_path(tables_dir, "raw_files"))


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(COMMIT_SCHEMA).parquet(table_path(tables_dir, "consumer_commits"))


def detector_records(
    spark: SparkSession,
    tables_dir: str,
    columns: Sequence[str] = ENVELOPE,
    payload_lengths: bool = False,
    payload_digests: bool = False,
) -> DataFrame:
    """Records of the detector topic, each (partition, offset) once, with
    ``columns`` of their envelope; with ``payload_lengths`` (and
    ``payload_digests``), the payload's length ``value_length`` (and SHA-256
    digest ``value_sha256``) instead of the payload."""
    return topic_records(
        landed(spark, tables_dir), DETECTOR_TOPIC, columns,
        payload_lengths=payload_lengths, payload_digests=payload_digests,
    )


def detector_words(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    return message_words(detector_records(spark, tables_dir, (*keep, "value")), keep=keep)


def detector_hits(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Hits of every valid detector message; ``keep`` picks envelope columns."""
    return unpack_hits(detector_records(spark, tables_dir, (*keep, "value")), keep=keep)


def batched_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits with the 500 ms batch of their message in ``batch_start``."""
    from orbitflow.operators.batches import batch_start

    records = detector_records(spark, tables_dir, ("timestamp", "value")).withColumn("batch_start", batch_start())
    return unpack_hits(records, keep=("batch_start", "partition", "offset"))


def link_column() -> F.Column:
    return F.col("key").cast("string")
