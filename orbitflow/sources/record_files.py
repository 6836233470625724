"""A Spark data source that reads run files as fixed-length records.

``binaryFile`` loads a whole file into one row, so a file must stay below
2 GiB and is read by one task. This source splits every file into
record-aligned byte ranges, one input partition per range, and each task
reads only its range. Files are listed and opened through ``pyarrow.fs``,
so local, HDFS and object-store paths work alike.

Files whose length is not a whole number of records are rejected whole and
give no rows (:func:`orbitflow.sources.run_files.partial_files` lists them).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from orbitflow.functions.layout import RECORD_BYTES

RECORD_SCHEMA = "path string, record_index long, value binary"


@dataclass
class RecordRange(InputPartition):
    path: str
    first: int
    stop: int


def _filesystem(path: str):
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


class RunFileReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.record_bytes = int(options.get("recordBytes", RECORD_BYTES))
        self.split_bytes = int(options.get("splitBytes", 128 << 20))
        self.suffix = options.get("suffix", ".dat")
        self.batch_records = int(options.get("batchRecords", 4096))

    def partitions(self):
        from pyarrow import fs

        filesystem, base = _filesystem(self.path)
        info = filesystem.get_file_info(base)
        if info.type == fs.FileType.File:
            files = [info]
        else:
            files = filesystem.get_file_info(fs.FileSelector(base, recursive=True))
        per_split = max(1, self.split_bytes // self.record_bytes)
        ranges = []
        for f in sorted(files, key=lambda i: i.path):
            if f.type != fs.FileType.File or not f.path.endswith(self.suffix):
                continue
            if f.size % self.record_bytes != 0:
                continue
            n = f.size // self.record_bytes
            location = f.path if "://" not in self.path else self.path.split("://", 1)[0] + "://" + f.path
            ranges += [RecordRange(location, s, min(n, s + per_split)) for s in range(0, n, per_split)]
        return ranges

    def read(self, partition: RecordRange):
        import pyarrow as pa

        filesystem, path = _filesystem(partition.path)
        with filesystem.open_input_file(path) as handle:
            handle.seek(partition.first * self.record_bytes)
            index = partition.first
            while index < partition.stop:
                count = min(self.batch_records, partition.stop - index)
                data = handle.read(count * self.record_bytes)
                values = [data[i * self.record_bytes : (i + 1) * self.record_bytes] for i in range(count)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([partition.path] * count, pa.string()),
                        pa.array(range(index, index + count), pa.int64()),
                        pa.array(values, pa.binary()),
                    ],
                    names=["path", "record_index", "value"],
                )
                index += count


class RunFileRecords(DataSource):
    """``spark.read.format("run_file_records").option("path", ...)``."""

    @classmethod
    def name(cls) -> str:
        return "run_file_records"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return RunFileReader(self.options)


def read_run_file_records(
    spark: SparkSession, path: str, record_bytes: int = RECORD_BYTES, split_bytes: int = 128 << 20, suffix: str = ".dat"
) -> DataFrame:
    """Records of every complete run file under ``path``: path, record_index, value."""
    spark.dataSource.register(RunFileRecords)
    return (
        spark.read.format(RunFileRecords.name())
        .option("path", path)
        .option("recordBytes", str(record_bytes))
        .option("splitBytes", str(split_bytes))
        .option("suffix", suffix)
        .load()
    )
