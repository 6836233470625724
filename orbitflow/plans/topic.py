"""Jobs over the landed topic and the consumer commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitflow.functions.layout import DETECTOR_TOPIC
from orbitflow.operators import commits as commit_ops, decode, landing
from orbitflow.plans.tables import commits, detector_records, landed
from orbitflow.session import new_work_dir


def message_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload of each detector record, envelope dropped."""
    return detector_records(spark, tables_dir, ("value",)).select("value")


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector records with partition, offset, timestamp and payload, each once."""
    return detector_records(spark, tables_dir, ("timestamp", "value")).select("partition", "offset", "timestamp", "value")


def payload_validation(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Records whose payload is not exactly 1024 bytes. Undecodable ones (null
    or short) are written with their envelope to a quarantine folder.

    Copies of a record are identical, so the rejection filter runs before the
    deduplication and only rejected records are shuffled with their payload;
    the status needs only payload lengths."""
    decode.rejected_records(detector_records(spark, tables_dir)).write.mode("overwrite").parquet(
        quarantine or new_work_dir(spark, "payload-quarantine")
    )
    return decode.payload_status(detector_records(spark, tables_dir, (), payload_lengths=True))


def message_dedup(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Each landed record once, merged into a table keyed by (topic, partition, offset)."""
    from orbitflow.operators.dedup import merge_new_records, read_unique_records

    target = table or new_work_dir(spark, "landed-unique")
    merge_new_records(spark, landed(spark, tables_dir), target)
    return read_unique_records(spark, target)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.duplicate_deliveries(landed(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.offset_gaps(landed(spark, tables_dir))


def out_of_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.out_of_order_records(detector_records(spark, tables_dir, ("timestamp",)))


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.repeated_payloads(detector_records(spark, tables_dir, ("key",), payload_digests=True))


def partition_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.partition_load(detector_records(spark, tables_dir, ("key",), payload_lengths=True))


def throughput_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.throughput_per_second(detector_records(spark, tables_dir, ("timestamp",), payload_lengths=True))


def link_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.link_sessions(detector_records(spark, tables_dir, ("timestamp", "key")))


def latest_commits(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Current position of every group and partition, kept as an upserted table."""
    from orbitflow.operators.dedup import read_latest_commits, upsert_latest_commits

    target = table or new_work_dir(spark, "latest-commits")
    upsert_latest_commits(spark, commits(spark, tables_dir), target)
    return read_latest_commits(spark, target)


def commit_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commit_ops.commit_rewinds(commits(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commit_ops.consumer_lag(commits(spark, tables_dir), landed(spark, tables_dir), DETECTOR_TOPIC)


def resume_after_stop(spark: SparkSession, tables_dir: str, group_id: str = "dt-monitor") -> DataFrame:
    """Records the group still has to process, from its newest committed offsets."""
    positions = commit_ops.group_positions(commits(spark, tables_dir), group_id, DETECTOR_TOPIC)
    records = detector_records(spark, tables_dir)
    return commit_ops.records_to_resume(records, positions).select("partition", "offset", "timestamp", "key", "value")

