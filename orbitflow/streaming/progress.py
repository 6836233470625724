"""How long the live monitor's micro-batches take."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitflow.functions.layout import BATCH_MILLIS

PROGRESS_SCHEMA = "run_id long, batch_id long, trigger_start timestamp, input_rows long, trigger_ms long, add_batch_ms long"


def progress_rows(spark: SparkSession, reports: Iterable[dict], run_id: int) -> DataFrame:
    """Progress reports of a streaming query (its ``recentProgress``) as rows
    that can be appended to a table of reports. Idle triggers, which ran no
    micro-batch, have a null ``add_batch_ms``."""
    rows = []
    for report in reports:
        took = report["durationMs"]
        rows.append((run_id, report["batchId"], report["timestamp"], report["numInputRows"], took.get("triggerExecution"), took.get("addBatch")))
    texts = spark.createDataFrame(rows, PROGRESS_SCHEMA.replace("timestamp", "string"))
    return texts.withColumn("trigger_start", F.col("trigger_start").cast("timestamp"))


def batch_latency(reports: DataFrame, interval_ms: int = BATCH_MILLIS) -> DataFrame:
    """Per micro-batch, its time and what was left of the interval; ``late``
    where it took longer. Repeated reports count once, idle triggers not."""
    ran = reports.where(F.col("add_batch_ms").isNotNull()).dropDuplicates(["run_id", "trigger_start"])
    return ran.select(
        "run_id", "batch_id", "trigger_start", "input_rows", F.col("add_batch_ms").alias("processing_ms"), "trigger_ms",
        (F.lit(interval_ms).cast("long") - F.col("trigger_ms")).alias("margin_ms"), (F.col("trigger_ms") > interval_ms).alias("late"),
    )
