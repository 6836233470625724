"""Cutting run files into records as the files land.

The recorder closes a run file and the next one starts; this job picks up
each new file once, cuts it into fixed-length records and publishes them,
and sets aside whole files that end in a partial record. Cutting is a
projection of each file row (``explode`` of the record indexes and one
``substring`` per record), so a micro-batch needs no shuffle and its work
spreads over the tasks reading the new files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orbitflow.functions.layout import RECORD_BYTES
from orbitflow.sources.run_files import file_records, partial_files
from orbitflow.streaming import runner

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("record_index", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
    ]
)


@dataclass(frozen=True)
class RecordCutting:
    """Where the records and the rejected files of each micro-batch go."""

    records_path: str
    rejected_path: str
    checkpoint: str
    record_bytes: int = RECORD_BYTES

    def _on_batch(self, files: DataFrame, batch_id: int) -> None:
        runner.write_batch(file_records(files, self.record_bytes), self.records_path, batch_id)
        # Only the file metadata is read for the rejected files, not their content.
        rejected = partial_files(files, self.record_bytes).select("path", "modificationTime", "length")
        runner.write_batch(rejected, self.rejected_path, batch_id)

    def start(self, files: DataFrame, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Starts cutting the file stream ``files`` (path, modificationTime,
        length, content)."""
        return runner.start(
            files, self._on_batch, self.checkpoint, available_now=available_now, processing_time=processing_time
        )

    def records(self, spark: SparkSession) -> DataFrame:
        return runner.read_published(spark, self.records_path, RECORD_SCHEMA)

    def rejected(self, spark: SparkSession) -> DataFrame:
        return runner.read_published(spark, self.rejected_path, REJECTED_SCHEMA)
