"""Streaming results with records arriving in any order, and across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orbitflow.operators import batches, occupancy
from orbitflow.operators.decode import unpack_hits
from orbitflow.plans import streams
from orbitflow.plans.tables import detector_records, landed
from tests.conftest import spark_rows, tables_dir


def inbox(spark, folder: str, newest_first: bool, parts: range = range(6)) -> str:
    """The landed topic as six files, one per ten minutes of record time."""
    rows = landed(spark, tables_dir("sf0.01"))
    for k in parts:
        minutes = F.minute("timestamp")
        part = rows.where((minutes >= 10 * k) & (minutes < 10 * k + 10)).coalesce(1)
        part.write.parquet(os.path.join(folder, f"part-{k}"))
        # File streams take the oldest file first.
        for name in os.listdir(os.path.join(folder, f"part-{k}")):
            age = 1_700_000_000 + (6 - k if newest_first else k) * 100
            os.utime(os.path.join(folder, f"part-{k}", name), (age, age))
    return folder


def stream(spark, folder: str):
    from orbitflow.sources.topic import read_topic_stream

    options = {"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"}
    return read_topic_stream(spark, landed_path=folder, options=options)


def test_restart_keeps_every_document_once(spark, scratch):
    folder = inbox(spark, f"{scratch}/in", False, range(2, 6))
    first = spark_rows(streams.monitor_documents(stream(spark, folder), f"{scratch}/work"))
    assert spark_rows(streams.monitor_documents(stream(spark, folder), f"{scratch}/work")) == first
    inbox(spark, folder, False, range(2))
    docs = streams.monitor_documents(stream(spark, folder), f"{scratch}/work")
    records = detector_records(spark, tables_dir("sf0.01")).withColumn("batch_start", batches.batch_start())
    expected = batches.monitor_documents(unpack_hits(records, keep=("batch_start", "partition", "offset")))
    assert spark_rows(docs) == spark_rows(expected)
