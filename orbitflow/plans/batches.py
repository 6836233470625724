"""Batch-local jobs: what the streaming job computes per 500 ms batch, over
the whole stored table in one plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitflow.operators import batches, occupancy as occ_ops, quality, trigger
from orbitflow.plans.tables import batched_hits, detector_records


def occupancy_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occ_ops.occupancy(batched_hits(spark, tables_dir), ("batch_start",))


def event_hits_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trigger.event_hits(batched_hits(spark, tables_dir), ("batch_start",))


def late_event_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    lost = trigger.lost_event_hits(batched_hits(spark, tables_dir), ("batch_start",))
    return lost.select("partition", "offset", "word_idx", "ORBIT_CNT", "batch_start")


def micro_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.micro_batches(detector_records(spark, tables_dir, ("timestamp",), payload_lengths=True))


def empty_batch_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.empty_batch_gate(spark, detector_records(spark, tables_dir, ("timestamp",), payload_lengths=True))


def trigger_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.trigger_gate(batched_hits(spark, tables_dir))


def batch_occupancy_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.occupancy_documents(batched_hits(spark, tables_dir))


def batch_event_documents(spark: SparkSession, tables_dir: str, dedupe: bool = False) -> DataFrame:
    return batches.event_documents(batched_hits(spark, tables_dir), dedupe)


def occupancy_anomaly_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.occupancy_anomaly_batches(batched_hits(spark, tables_dir))
