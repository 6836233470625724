"""Recorded run files: headerless runs of fixed-length binary records.

A run-file table has one row per file (path, modificationTime, length,
content), the schema of Spark's ``binaryFile`` source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitflow.functions.layout import RECORD_BYTES

RUN_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_run_file_table(spark: SparkSession, path: str) -> DataFrame:
    """Run files already stored as a parquet table of (path, ..., content)."""
    return spark.read.schema(RUN_FILE_SCHEMA).parquet(path)


def read_run_files(spark: SparkSession, path: str, glob: str = "*.dat", recursive: bool = True) -> DataFrame:
    """Run files on storage, read with Spark's ``binaryFile`` source.

    Each file is one row holding its whole content, so a file must stay
    below 2 GiB.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
        .select("path", "modificationTime", "length", "content")
    )


def read_run_file_stream(
    spark: SparkSession,
    path: str,
    glob: str = "*.dat",
    recursive: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run files as they land under ``path``, read as a stream with Spark's
    ``binaryFile`` source. Each new file arrives once, as one row holding its
    whole content; ``max_files_per_trigger`` bounds a micro-batch."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(RUN_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select("path", "modificationTime", "length", "content")


def read_run_file_table_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stored run-file tables (parquet with the ``binaryFile`` columns) read
    as a stream as their parquet files appear in ``folder``."""
    reader = spark.readStream.schema(RUN_FILE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def complete_files(files: DataFrame, record_bytes: int = RECORD_BYTES) -> DataFrame:
    """Files whose length is a whole number of records (empty files included)."""
    return files.where(F.col("length") % record_bytes == 0)


def partial_files(files: DataFrame, record_bytes: int = RECORD_BYTES) -> DataFrame:
    """Files ending in a partial record; they are rejected whole."""
    return files.where(F.col("length") % record_bytes != 0)


def file_records(files: DataFrame, record_bytes: int = RECORD_BYTES) -> DataFrame:
    """Cut complete files into records: path, record_index, value.

    Files ending in a partial record give no records (see :func:`partial_files`).
    """
    if record_bytes < 1:
        raise ValueError("record_bytes must be positive")
    full = files.where((F.col("length") % record_bytes == 0) & (F.col("length") >= record_bytes))
    indexed = full.select(
        "path",
        F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"length div {record_bytes}") - 1)).alias("record_index"),
        "content",
    )
    return indexed.select(
        "path",
        "record_index",
        F.substring(
            F.col("content"), (F.col("record_index") * record_bytes + 1).cast("int"), F.lit(record_bytes)
        ).alias("value"),
    )
