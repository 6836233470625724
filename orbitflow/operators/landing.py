"""Checks on a landed topic: repeated deliveries, lost offsets, late records,
replayed payloads, partition load and throughput.

Landing is at-least-once: a record (topic, partition, offset) may be in
several rows, always with identical content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitflow.functions.words import link_name
from orbitflow.operators.decode import payload_bytes
from orbitflow.operators.ordered import (
    offset_bucket,
    time_bucket,
    with_previous,
    with_running_max_before,
    with_running_sum,
)
from orbitflow.sources.topic import RECORD_KEY, payload_digest


def duplicate_deliveries(landed: DataFrame) -> DataFrame:
    """Records present in more than one row, with their number of rows."""
    return (
        landed.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


def offset_gaps(landed: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Maximal runs of offsets missing between 0 and each partition's highest
    landed offset: topic, partition, gap_start, gap_end, missing."""
    offsets = landed.select(*RECORD_KEY).distinct()
    with_prev = with_previous(
        offsets, ["topic", "partition"], ["offset"], ["offset"], offset_bucket("offset", bucket_size)
    )
    start = F.coalesce(F.col("prev_offset") + 1, F.lit(0).cast("long"))
    gaps = with_prev.select("topic", "partition", start.alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    return gaps.where(F.col("gap_end") >= F.col("gap_start")).select(
        "*", (F.col("gap_end") - F.col("gap_start") + 1).alias("missing")
    )


def out_of_order_records(records: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Records older than some record at a lower offset of their partition,
    with lateness_ms behind the latest such timestamp."""
    scanned = with_running_max_before(
        records.select("partition", "offset", "timestamp"),
        ["partition"],
        ["offset"],
        "timestamp",
        offset_bucket("offset", bucket_size),
        "_newest_before",
    )
    return scanned.where(F.col("_newest_before") > F.col("timestamp")).select(
        "partition",
        "offset",
        "timestamp",
        (F.unix_millis("_newest_before") - F.unix_millis("timestamp")).alias("lateness_ms"),
    )


def repeated_payloads(records: DataFrame) -> DataFrame:
    """Non-null payloads held by two or more records: the first record
    (smallest partition, offset), copies and keyless copies.

    ``records`` holds each record once, with its payload or with
    ``value_length`` and ``value_sha256``. Payloads are grouped by their length
    and SHA-256 digest, which identify the bytes (a collision is
    computationally infeasible), so the shuffle carries a 36-byte key
    instead of the payload. The aggregation is combinable, so even a payload
    carried by a large share of all records reaches the shuffle as one row
    per task.
    """
    length = payload_bytes(records)
    digest = F.col("value_sha256") if "value_sha256" in records.columns else payload_digest(F.col("value"))
    per_payload = records.where(length.isNotNull()).groupBy(length.alias("_length"), digest.alias("_digest")).agg(
        F.min(F.struct("partition", "offset")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("key").isNull()).alias("keyless"),
    )
    return per_payload.where(F.col("copies") >= 2).select(
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        "copies",
        "keyless",
    )


def partition_load(records: DataFrame) -> DataFrame:
    """Records, bytes, distinct links and keyless records per partition, and
    each partition's share of all records."""
    per_partition = records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(payload_bytes(records)), F.lit(0)).cast("long").alias("bytes"),
        F.count_distinct("key").alias("links"),
        F.count_if(F.col("key").isNull()).alias("keyless"),
    )
    # One row per topic partition: the total is a window over a small table.
    return per_partition.select(
        "partition",
        "records",
        "bytes",
        "links",
        "keyless",
        (F.col("records") / F.sum("records").over(Window.partitionBy())).alias("share"),
    )


def throughput_per_second(records: DataFrame) -> DataFrame:
    """Records and payload bytes per whole UTC second of record time."""
    return records.groupBy(F.date_trunc("second", "timestamp").alias("second_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(payload_bytes(records)), F.lit(0)).cast("long").alias("bytes"),
    )


def link_sessions(records: DataFrame, gap_seconds: int = 30, bucket_millis: int = 60_000) -> DataFrame:
    """Activity sessions of each readout link: a new session starts after a
    silence of at least ``gap_seconds``."""
    linked = records.select(
        link_name("key").alias("link"), "timestamp", "partition", "offset"
    ).where(F.col("link").isNotNull())
    order = ["timestamp", "partition", "offset"]
    bucket = time_bucket("timestamp", bucket_millis)
    prev = with_previous(linked, ["link"], order, ["timestamp"], bucket)
    starts = prev.withColumn(
        "_start",
        (
            F.col("prev_timestamp").isNull()
            | (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp") >= gap_seconds * 1_000_000)
        ).cast("long"),
    )
    numbered = with_running_sum(starts, ["link"], order, "_start", bucket, "_session")
    return numbered.groupBy("link", "_session").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("records"),
    ).drop("_session")
