"""Streaming jobs over a folder of tables.

Each job reads daq_messages.parquet of the folder as a stream of landed
records (or the run files for replays), runs to the end of that bounded
input with ``availableNow``, and returns what it published. The same
classes run on a live Kafka topic with ``read_topic_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitflow.operators.decode import unpack_hits
from orbitflow.operators.trigger import trigger_candidates
from orbitflow.session import new_work_dir
from orbitflow.sources.topic import read_topic_stream
from orbitflow.streaming import runner, windows
from orbitflow.streaming.monitor import DetectorMonitor, MonitorSinks
from orbitflow.streaming.partials import PartialResults, summed

# Files of the landed topic that one micro-batch takes at most.
FILES_PER_BATCH = 64


def detector_stream(
    spark: SparkSession, tables_dir: str, glob: str = "daq_messages.parquet", files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """The landed detector topic of the folder, read as a stream."""
    options = {"pathGlobFilter": glob, "maxFilesPerTrigger": str(files_per_batch)}
    return read_topic_stream(spark, landed_path=tables_dir, options=options)


def monitor_documents(records: DataFrame, work: str, dedupe: bool = False) -> DataFrame:
    """(batch_start, doc, value): the documents that the monitor publishes of the
    stream to its two topics under ``work``, in their last version."""
    sinks = MonitorSinks(f"{work}/occupancy", f"{work}/event", f"{work}/quarantine", f"{work}/commits")
    monitor = DetectorMonitor(sinks, work, dedupe=dedupe)
    runner.run_to_end(monitor.start(records))
    return monitor.published(records.sparkSession)


def detector_stream_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, the occupancy document and, when triggered, the event document."""
    return monitor_documents(detector_stream(spark, tables_dir), new_work_dir(spark, "monitor"))


def stream_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = monitor_documents(detector_stream(spark, tables_dir), new_work_dir(spark, "stream-occupancy"))
    return docs.where(F.col("doc") == "occupancy").select("batch_start", "value")


def stream_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = monitor_documents(detector_stream(spark, tables_dir), new_work_dir(spark, "stream-events"))
    return docs.where(F.col("doc") == "event").select("batch_start", "value")


def stream_events_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = monitor_documents(detector_stream(spark, tables_dir), new_work_dir(spark, "stream-events"), dedupe=True)
    return docs.where(F.col("doc") == "event").select("batch_start", "value")


def batch_totals(records: DataFrame, work: str) -> DataFrame:
    parts = PartialResults(work, windows.batch_summary).run(records)
    return windows.finalize_batch_summary(summed(parts, "messages", "invalid"))


def stream_micro_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages, invalid ones and hits of every 500 ms batch of the stream."""
    return batch_totals(detector_stream(spark, tables_dir), new_work_dir(spark, "micro-batches"))


def unique_topic_records(records: DataFrame, work: str) -> DataFrame:
    return PartialResults(work, lambda new: new.select("partition", "offset", "timestamp", "value")).run(records)


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record of the detector topic once, as delivered by the stream."""
    return unique_topic_records(detector_stream(spark, tables_dir), new_work_dir(spark, "topic-source"))


def window_totals(records: DataFrame, work: str) -> DataFrame:
    parts = PartialResults(work, windows.windowed_hit_counts).run(records)
    return windows.finalize_windowed(summed(parts, "COUNT"))


def windowed_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy per one-minute window of record time."""
    return window_totals(detector_stream(spark, tables_dir), new_work_dir(spark, "windowed-occupancy"))


def running_totals(records: DataFrame, work: str) -> DataFrame:
    return summed(PartialResults(work, windows.running_occupancy).run(records), "COUNT")


def cumulative_occupancy_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running occupancy across the whole stream."""
    return running_totals(detector_stream(spark, tables_dir), new_work_dir(spark, "running-occupancy"))


def trigger_rates(records: DataFrame, work: str) -> DataFrame:
    parts = PartialResults(work, windows.sliding_trigger_counts).run(records)
    return windows.finalize_sliding(summed(parts, "_n"))


def sliding_trigger_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigger hits and triggered orbits per sliding one-minute window."""
    return trigger_rates(detector_stream(spark, tables_dir), new_work_dir(spark, "sliding-trigger-rate"))


def built_events(records: DataFrame, work: str) -> DataFrame:
    """Events across batches from the few hits whose orbit could be triggered."""
    candidates = PartialResults(work, lambda new: trigger_candidates(unpack_hits(new, keep=("timestamp",))))
    return windows.orbit_events_within(candidates.run(records))


def stream_event_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per triggered orbit across batches, within 10 s of its first trigger."""
    return built_events(detector_stream(spark, tables_dir), new_work_dir(spark, "event-building"))


def stream_replay(spark: SparkSession, tables_dir: str, iterations: int = 2, rows_per_batch: int = 1000) -> DataFrame:
    """Throttled replay of the run files: rows per micro-batch over all passes."""
    from orbitflow.plans.files import binary_record_scan
    from orbitflow.streaming.replay import replay_stream

    work = new_work_dir(spark, "replay")
    return replay_stream(
        spark, binary_record_scan(spark, tables_dir), iterations, rows_per_batch, f"{work}/out", f"{work}/checkpoint"
    )


def raw_file_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run files cut into 1024-byte records as the stored run-file table
    arrives as a stream; files ending in a partial record are set aside."""
    from orbitflow.sources.run_files import read_run_file_table_stream
    from orbitflow.streaming.recording import RecordCutting

    work = new_work_dir(spark, "raw-file-stream")
    cutting = RecordCutting(f"{work}/records", f"{work}/rejected", f"{work}/checkpoint")
    files = read_run_file_table_stream(spark, tables_dir, glob="raw_files.parquet")
    runner.run_to_end(cutting.start(files))
    return cutting.records(spark)


def batch_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each micro-batch of the live monitor kept within its interval."""
    from orbitflow.plans.tables import table_path
    from orbitflow.streaming import progress

    reports = spark.read.schema(progress.PROGRESS_SCHEMA).parquet(table_path(tables_dir, "monitor_progress"))
    return progress.batch_latency(reports)
